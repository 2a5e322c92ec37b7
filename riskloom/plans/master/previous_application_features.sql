-- Each customer's earlier applications.
SELECT
    sk_id_curr,
    count(*) AS prev_app_count,
    count(*) FILTER (name_contract_status = 'Approved') AS prev_approved_count,
    count(*) FILTER (name_contract_status = 'Refused') AS prev_refused_count,
    count(*) FILTER (name_contract_status = 'Canceled') AS prev_canceled_count,
    count(*) FILTER (name_contract_status = 'Unused offer') AS prev_unused_offer_count,
    count(*) FILTER (amt_application = 0 OR amt_application IS NULL) AS prev_zero_application_count,
    count(*) FILTER (amt_credit = 0 OR amt_credit IS NULL) AS prev_zero_credit_count,
    coalesce(sum(amt_application), 0) AS prev_amt_application_sum,
    avg(amt_application) AS prev_amt_application_mean,
    max(amt_application) AS prev_amt_application_max,
    coalesce(sum(amt_credit), 0) AS prev_amt_credit_sum,
    avg(amt_credit) AS prev_amt_credit_mean,
    max(amt_credit) AS prev_amt_credit_max,
    avg(amt_annuity) AS prev_amt_annuity_mean,
    max(days_decision) AS prev_days_decision_recent,
    min(days_decision) AS prev_days_decision_oldest,
    avg(days_decision) AS prev_days_decision_mean,
    avg(amt_credit / nullif(amt_application, 0)) AS prev_credit_application_ratio_mean,
    count(*) FILTER (days_first_drawing = 365243) AS prev_days_first_drawing_365243_flag_count,
    count(*) FILTER (days_first_due = 365243) AS prev_days_first_due_365243_flag_count,
    count(*) FILTER (days_last_due_1st_version = 365243) AS prev_days_last_due_1st_version_365243_flag_count,
    count(*) FILTER (days_last_due = 365243) AS prev_days_last_due_365243_flag_count,
    count(*) FILTER (days_termination = 365243) AS prev_days_termination_365243_flag_count,
    prev_approved_count / prev_app_count AS prev_approval_rate,
    prev_refused_count / prev_app_count AS prev_refusal_rate,
    prev_canceled_count / prev_app_count AS prev_canceled_rate
FROM finite_previous_application
WHERE sk_id_curr IS NOT NULL
GROUP BY sk_id_curr
