-- Labelled applications with implausible age, employment, income or debt burden.
WITH tests AS (
    SELECT
        days_employed = 365243 AS "high employment_sentinel",
        amt_credit / nullif(amt_income_total, 0) > 10 AS "high credit_over_10x",
        amt_credit / nullif(amt_income_total, 0) > 20 AS "high credit_over_20x",
        amt_annuity / nullif(amt_income_total, 0) > 0.5 AS "high annuity_over_half",
        amt_annuity > amt_income_total / 12 AS "high annuity_over_monthly_income",
        amt_income_total = 0 AS "high income_zero",
        amt_credit = 0 AS "high credit_zero",
        -days_birth / 365.25 < 21 AS "review age_under_21",
        -days_birth / 365.25 > 69 AS "review age_over_69",
        nullif(days_employed, 365243) > 0 AS "review employment_positive",
        amt_goods_price > amt_credit AS "review goods_over_credit"
    FROM finite_application_train
)
SELECT split_part(test, ' ', 2) AS check_name, split_part(test, ' ', 1) AS severity,
    count(*) FILTER (hit) AS match_count, count(*) AS total_rows, 100 * match_count / total_rows AS match_pct
FROM tests UNPIVOT INCLUDE NULLS (hit FOR test IN (COLUMNS(*)))
GROUP BY test
