-- Each labelled applicant's points from twelve warning rules.
-- uses: customer_master
SELECT
    sk_id_curr,
    if(app_credit_income_ratio > 2 AND app_credit_income_ratio <= 6, 1, 0)
        + if(app_annuity_income_ratio > 0.2, 1, 0) AS diag_affordability_signal_score,
    if(has_bureau_history = 0, 1, 0) + if(bureau_active_count > 3, 1, 0) + if(bureau_overdue_loan_count > 0, 1, 0)
        + if(bureau_debt_to_credit_sum_ratio > 0.5, 1, 0)
        + if(prev_refusal_rate > 0.25, 1, 0) AS diag_credit_history_signal_score,
    if(inst_late_payment_rate > 0.1, 1, 0) + if(inst_underpayment_rate > 0.1, 1, 0)
        + if(inst_payment_ratio_mean < 1, 1, 0) + if(cc_utilization_mean > 0.7, 1, 0)
        + if(pos_dpd_month_count > 0, 1, 0) AS diag_payment_behavior_signal_score,
    diag_affordability_signal_score + diag_credit_history_signal_score
        + diag_payment_behavior_signal_score AS diag_risk_signal_score,
    ['1. Low signal', '2. Medium signal', '3. High signal', '4. Very high signal']
        [least(diag_risk_signal_score // 2, 3) + 1] AS diag_risk_signal_group
FROM (
    SELECT sk_id_curr, has_bureau_history, round(COLUMNS('_(ratio|rate|mean|count)$'), 9)
    FROM customer_master
    WHERE is_train = 1
)
