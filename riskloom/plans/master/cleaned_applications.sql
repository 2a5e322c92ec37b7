-- All applications with placeholders removed, and with flags, ages and affordability ratios added.
WITH united AS (
    SELECT *, 1 AS is_train FROM finite_application_train
    UNION ALL BY NAME
    SELECT *, 0 AS is_train FROM finite_application_test
)
SELECT
    * REPLACE (nullif(code_gender, 'XNA') AS code_gender, nullif(days_employed, 365243) AS days_employed),
    (united.code_gender IS NOT DISTINCT FROM 'XNA')::INT AS code_gender_unknown_flag,
    (united.days_employed IS NOT DISTINCT FROM 365243)::INT AS days_employed_anom_flag,
    (18 - list_count([*COLUMNS('_avg$')])
        - list_count([fondkapremont_mode, housetype_mode, wallsmaterial_mode, emergencystate_mode])
    )::INT AS app_property_missing_count,
    app_property_missing_count / 18 AS app_property_missing_ratio,
    (app_property_missing_count > 0)::INT AS app_property_any_missing_flag,
    (own_car_age IS NULL)::INT AS app_own_car_age_missing_flag,
    -days_birth / 365.25 AS app_age_years,
    -nullif(united.days_employed, 365243) / 365.25 AS app_employed_years,
    -days_registration / 365.25 AS app_registration_years,
    -days_id_publish / 365.25 AS app_id_publish_years,
    -days_last_phone_change / 365.25 AS app_last_phone_change_years,
    amt_credit / nullif(amt_income_total, 0) AS app_credit_income_ratio,
    amt_annuity / nullif(amt_income_total, 0) AS app_annuity_income_ratio,
    amt_goods_price / nullif(amt_credit, 0) AS app_goods_credit_ratio,
    amt_income_total / nullif(cnt_fam_members, 0) AS app_income_per_person,
    cnt_children / nullif(cnt_fam_members, 0) AS app_children_ratio
FROM united
