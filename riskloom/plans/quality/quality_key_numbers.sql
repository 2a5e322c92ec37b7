-- The findings of the quality review in one row.
-- uses: missingness_vs_default, numeric_drift_psi, categorical_drift_psi, master_cells
WITH drift AS (SELECT psi_level FROM numeric_drift_psi UNION ALL SELECT psi_level FROM categorical_drift_psi)
SELECT
    count(*) AS customers,
    count(*) FILTER (target = 1) AS defaults,
    100 * avg(target) AS default_pct,
    (SELECT count(*) FROM missingness_vs_default) AS columns_with_missing,
    (SELECT count(*) FROM missingness_vs_default WHERE missing_pct > 30) AS columns_over_30pct_missing,
    (SELECT count(*) FROM missingness_vs_default WHERE is_signal) AS signal_columns,
    count(*) FILTER (days_employed = 365243) AS sentinel_rows,
    100 * avg(target) FILTER (days_employed = 365243) AS sentinel_default_pct,
    100 * avg(target) FILTER (days_employed IS DISTINCT FROM 365243) AS other_default_pct,
    count(*) FILTER (amt_credit / nullif(amt_income_total, 0) > 10) AS credit_over_10x_rows,
    count(*) FILTER (amt_annuity / nullif(amt_income_total, 0) > 0.5) AS annuity_over_half_rows,
    (SELECT count(*) FROM installments_payments) AS payment_rows,
    (SELECT count(*) FROM installments_payments WHERE days_entry_payment > days_instalment) AS late_payment_rows,
    (SELECT count(*) FROM finite_installments_payments WHERE amt_payment < amt_instalment) AS underpayment_rows,
    (SELECT count(*) FROM drift WHERE psi_level = 'high') AS high_drift_columns,
    (SELECT count(*) FROM drift WHERE psi_level = 'medium') AS medium_drift_columns,
    (SELECT 100 * avg((label IS NULL)::INT) FROM master_cells WHERE labelled) AS master_missing_pct
FROM finite_application_train
