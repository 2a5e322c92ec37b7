-- Each applicant's latest records, ties included, and their lateness weighted by recency.
WITH loans AS (
    SELECT sk_id_curr, count(*) AS n, max(days_credit) AS newest, avg(amt_credit_sum) AS amount_mean,
        min(amt_credit_sum) AS amount_min, avg(owed) AS owed_mean, max(owed) AS owed_max, stddev_samp(owed) AS owed_std
    FROM (
        SELECT *, amt_credit_sum_debt / nullif(amt_credit_sum, 0) AS owed
        FROM finite_bureau WHERE days_credit IS NOT NULL
        QUALIFY rank() OVER (PARTITION BY sk_id_curr ORDER BY days_credit DESC) <= 3
    ) GROUP BY sk_id_curr
), payments AS (
    SELECT sk_id_curr, count(*) FILTER (is_recent) AS n, min(amt_instalment) FILTER (is_recent) AS due_min,
        avg(CASE WHEN delay < 0 THEN 0 ELSE delay END) FILTER (is_recent) AS late_mean,
        sum(CASE WHEN delay > 0 THEN weight ELSE 0 END) / sum(weight) AS late_share
    FROM (
        SELECT *, days_entry_payment::BIGINT - days_instalment AS delay, atan2(365.25, -days_instalment) AS weight,
            rank() OVER (PARTITION BY sk_id_curr ORDER BY days_instalment DESC) <= 12 AS is_recent
        FROM finite_installments_payments WHERE days_instalment IS NOT NULL
    ) GROUP BY sk_id_curr
), shop_loans AS (
    SELECT sk_id_curr, count(*) AS n, avg(cnt_instalment_future) AS left_mean,
        max(cnt_instalment_future) AS left_max, sum(cnt_instalment_future) AS left_sum
    FROM (
        SELECT * FROM finite_pos_cash_balance WHERE months_balance IS NOT NULL
        QUALIFY rank() OVER (PARTITION BY sk_id_curr ORDER BY months_balance DESC) <= 3
    ) GROUP BY sk_id_curr
), cards AS (
    SELECT sk_id_curr, count(*) AS n, max(amt_balance / nullif(amt_credit_limit_actual, 0)) AS use_max
    FROM (
        SELECT * FROM finite_credit_card_balance WHERE months_balance IS NOT NULL
        QUALIFY rank() OVER (PARTITION BY sk_id_curr ORDER BY months_balance DESC) <= 3
    ) GROUP BY sk_id_curr
)
SELECT
    sk_id_curr,
    coalesce(loans.n, 0) AS bureau_recent3_row_count,
    newest AS bureau_recent3_days_credit_max,
    amount_mean AS bureau_recent3_amt_credit_sum_mean,
    amount_min AS bureau_recent3_amt_credit_sum_min,
    owed_mean AS bureau_recent3_debt_credit_ratio_mean,
    owed_max AS bureau_recent3_debt_credit_ratio_max,
    owed_std AS bureau_recent3_debt_credit_ratio_std,
    coalesce(payments.n, 0) AS inst_recent12_row_count,
    due_min AS inst_recent12_amt_instalment_min,
    late_mean AS inst_recent12_days_late_positive_mean,
    coalesce(shop_loans.n, 0) AS pos_recent3_row_count,
    left_mean AS pos_recent3_cnt_instalment_future_mean,
    left_max AS pos_recent3_cnt_instalment_future_max,
    coalesce(left_sum, 0) AS pos_recent3_cnt_instalment_future_sum,
    coalesce(cards.n, 0) AS cc_recent3_row_count,
    use_max AS cc_recent3_utilization_max,
    late_share AS inst_late_recency_weighted
FROM (SELECT sk_id_curr FROM application_train UNION ALL SELECT sk_id_curr FROM application_test)
LEFT JOIN loans USING (sk_id_curr)
LEFT JOIN payments USING (sk_id_curr)
LEFT JOIN shop_loans USING (sk_id_curr)
LEFT JOIN cards USING (sk_id_curr)
