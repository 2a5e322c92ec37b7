-- Each customer's card use.
WITH months AS (
    SELECT *, amt_balance / nullif(amt_credit_limit_actual, 0) AS utilization
    FROM finite_credit_card_balance
    WHERE sk_id_curr IS NOT NULL
)
SELECT
    sk_id_curr,
    count(months_balance) AS cc_month_count,
    count(DISTINCT sk_id_prev) AS cc_prev_count,
    max(months_balance) AS cc_months_balance_recent,
    min(months_balance) AS cc_months_balance_oldest,
    count(*) FILTER (name_contract_status = 'Active') AS cc_active_month_count,
    count(*) FILTER (name_contract_status = 'Completed') AS cc_completed_month_count,
    count(*) FILTER (nullif(amt_credit_limit_actual, 0) IS NULL) AS cc_zero_limit_month_count,
    count(*) FILTER (utilization > 1) AS cc_utilization_gt_1_month_count,
    count(*) FILTER (amt_balance < 0) AS cc_negative_balance_month_count,
    avg(amt_balance) AS cc_amt_balance_mean,
    max(amt_balance) AS cc_amt_balance_max,
    coalesce(sum(amt_balance), 0) AS cc_amt_balance_sum,
    avg(amt_credit_limit_actual) AS cc_credit_limit_mean,
    max(amt_credit_limit_actual) AS cc_credit_limit_max,
    avg(utilization) AS cc_utilization_mean,
    max(utilization) AS cc_utilization_max,
    coalesce(sum(amt_drawings_current), 0) AS cc_drawings_current_sum,
    avg(amt_drawings_current) AS cc_drawings_current_mean,
    coalesce(sum(amt_payment_current), 0) AS cc_payment_current_sum,
    avg(amt_payment_current) AS cc_payment_current_mean,
    avg(amt_total_receivable) AS cc_total_receivable_mean,
    max(amt_total_receivable) AS cc_total_receivable_max,
    count(*) FILTER (sk_dpd > 0) AS cc_dpd_month_count,
    count(*) FILTER (sk_dpd_def > 0) AS cc_dpd_def_month_count,
    max(sk_dpd) AS cc_sk_dpd_max,
    avg(sk_dpd) AS cc_sk_dpd_mean,
    max(sk_dpd_def) AS cc_sk_dpd_def_max,
    avg(sk_dpd_def) AS cc_sk_dpd_def_mean,
    cc_zero_limit_month_count / nullif(cc_month_count, 0) AS cc_zero_limit_month_rate,
    cc_utilization_gt_1_month_count / nullif(cc_month_count, 0) AS cc_utilization_gt_1_month_rate,
    cc_dpd_month_count / nullif(cc_month_count, 0) AS cc_dpd_month_rate
FROM months
GROUP BY sk_id_curr
