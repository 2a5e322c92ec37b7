-- Each customer's payment behaviour.
WITH payments AS (
    SELECT *,
        days_entry_payment - days_instalment AS delay,
        CASE WHEN delay < 0 THEN 0 ELSE delay END AS days_late,
        CASE WHEN delay > 0 THEN 0 ELSE -delay END AS days_early,
        amt_payment / nullif(amt_instalment, 0) AS payment_ratio
    FROM finite_installments_payments
    WHERE sk_id_curr IS NOT NULL
)
SELECT
    sk_id_curr,
    count(num_instalment_number) AS inst_payment_count,
    count(DISTINCT sk_id_prev) AS inst_prev_count,
    count(*) FILTER (delay > 0) AS inst_late_payment_count,
    count(*) FILTER (amt_payment < amt_instalment) AS inst_underpayment_count,
    count(*) FILTER (days_entry_payment IS NULL) AS inst_payment_missing_count,
    coalesce(sum(days_late), 0)::BIGINT AS inst_days_late_positive_sum,
    avg(days_late) AS inst_days_late_positive_mean,
    max(days_late) AS inst_days_late_positive_max,
    avg(days_early) AS inst_days_early_positive_mean,
    coalesce(sum(amt_instalment), 0) AS inst_amt_instalment_sum,
    avg(amt_instalment) AS inst_amt_instalment_mean,
    coalesce(sum(amt_payment), 0) AS inst_amt_payment_sum,
    avg(amt_payment) AS inst_amt_payment_mean,
    avg(payment_ratio) AS inst_payment_ratio_mean,
    min(payment_ratio) AS inst_payment_ratio_min,
    inst_late_payment_count / nullif(inst_payment_count, 0) AS inst_late_payment_rate,
    inst_underpayment_count / nullif(inst_payment_count, 0) AS inst_underpayment_rate,
    inst_amt_payment_sum / nullif(inst_amt_instalment_sum, 0) AS inst_total_payment_ratio
FROM payments
GROUP BY sk_id_curr
