-- All segments, signals and interactions of the labelled applicants.
-- uses: applicant_profile_segments, credit_history_segments, payment_behavior_segments, risk_signal_scores
SELECT *,
    diag_credit_income_group || ' | ' || diag_late_payment_group AS diag_int_affordability_late,
    diag_previous_refusal_group || ' | ' || diag_bureau_overdue_group AS diag_int_refusal_overdue,
    diag_payment_ratio_group || ' | ' || diag_cc_utilization_group AS diag_int_payment_cc
FROM (SELECT sk_id_curr, target FROM application_train)
JOIN applicant_profile_segments USING (sk_id_curr)
JOIN credit_history_segments USING (sk_id_curr)
JOIN payment_behavior_segments USING (sk_id_curr)
JOIN risk_signal_scores USING (sk_id_curr)
