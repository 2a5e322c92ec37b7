-- Placeholder codes and extreme incomes, and their default percent against the rest.
WITH tests AS (
    SELECT target,
        days_employed = 365243 AS days_employed_365243,
        code_gender = 'XNA' AS code_gender_xna,
        organization_type = 'XNA' AS organization_type_xna,
        name_family_status = 'Unknown' AS family_status_unknown,
        amt_annuity IS NULL AS annuity_missing,
        amt_income_total = 0 AS income_zero,
        amt_income_total > quantile_cont(amt_income_total, 0.99) OVER () AS income_above_p99,
        amt_income_total > quantile_cont(amt_income_total, 0.999) OVER () AS income_above_p999
    FROM finite_application_train
)
SELECT
    special_value,
    count(*) FILTER (hit) AS match_count,
    100 * match_count / count(*) AS match_pct,
    100 * avg(target) FILTER (hit) AS default_pct_special,
    100 * avg(target) FILTER (hit IS NOT TRUE) AS default_pct_other,
    default_pct_special - default_pct_other AS diff_pp
FROM tests UNPIVOT INCLUDE NULLS (hit FOR special_value IN (COLUMNS(* EXCLUDE target)))
GROUP BY special_value
