-- Mean with its margin, variance, median and mode of the headline risk variables.
-- uses: master_cells
WITH cells AS (
    SELECT feature, value, round(value, 5) AS rounded, count(value) OVER (PARTITION BY feature, rounded) AS frequency
    FROM master_cells
    WHERE labelled AND feature IN (
        'amt_income_total', 'amt_credit', 'amt_annuity', 'app_age_years', 'app_employed_years',
        'app_credit_income_ratio', 'app_annuity_income_ratio', 'bureau_loan_count', 'bureau_active_count',
        'bureau_debt_to_credit_sum_ratio', 'prev_app_count', 'prev_refusal_rate', 'inst_late_payment_rate',
        'inst_underpayment_rate', 'inst_payment_ratio_mean', 'cc_utilization_mean', 'pos_dpd_month_rate'
    )
)
SELECT
    feature,
    count(value) AS value_count,
    avg(value) AS mean,
    sqrt(var_samp(value) / count(value)) AS standard_error,
    1.96 * standard_error AS margin_95,
    var_samp(value) AS variance,
    median(value) AS median_value,
    quantile_cont(value, 0.9) AS p90,
    first(rounded ORDER BY frequency DESC, rounded) AS mode_value,
    max(value) - min(value) AS value_range
FROM cells
GROUP BY feature
