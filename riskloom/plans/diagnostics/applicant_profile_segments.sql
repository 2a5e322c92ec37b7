-- Each labelled applicant's age, occupation and affordability segments.
WITH applicants AS (
    SELECT *, -days_birth / 365.25 AS age, coalesce(occupation_type, 'Unknown') AS occupation,
        amt_credit / nullif(amt_income_total, 0) AS credit, amt_annuity / nullif(amt_income_total, 0) AS annuity
    FROM finite_application_train
), common AS (
    SELECT occupation FROM applicants GROUP BY occupation ORDER BY count(*) DESC, occupation LIMIT 10
)
SELECT
    sk_id_curr,
    CASE
        WHEN age <= 30 THEN '1. <=30' WHEN age <= 40 THEN '2. 31-40' WHEN age <= 50 THEN '3. 41-50'
        WHEN age <= 60 THEN '4. 51-60' WHEN age > 60 THEN '5. 61+' ELSE 'Unknown'
    END AS diag_age_group,
    coalesce(name_contract_type, 'Unknown') AS diag_name_contract_type,
    coalesce(nullif(code_gender, 'XNA'), 'Unknown') AS diag_code_gender,
    coalesce(name_income_type, 'Unknown') AS diag_name_income_type,
    coalesce(name_education_type, 'Unknown') AS diag_name_education_type,
    coalesce(name_family_status, 'Unknown') AS diag_name_family_status,
    if(occupation IN (SELECT occupation FROM common), occupation, 'Other') AS diag_occupation_group,
    CASE
        WHEN credit <= 1 THEN '1. <=1x' WHEN credit <= 2 THEN '2. 1x-2x' WHEN credit <= 4 THEN '3. 2x-4x'
        WHEN credit <= 6 THEN '4. 4x-6x' WHEN credit > 6 THEN '5. >6x' ELSE 'Unknown'
    END AS diag_credit_income_group,
    CASE
        WHEN annuity <= 0.1 THEN '1. <=10%' WHEN annuity <= 0.2 THEN '2. 10-20%'
        WHEN annuity <= 0.3 THEN '3. 20-30%' WHEN annuity <= 0.4 THEN '4. 30-40%'
        WHEN annuity <= 0.6 THEN '5. 40-60%' WHEN annuity > 0.6 THEN '6. 60%+' ELSE 'Unknown'
    END AS diag_annuity_income_group
FROM applicants
