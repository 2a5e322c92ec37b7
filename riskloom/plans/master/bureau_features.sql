-- Each customer's loans at other lenders.
SELECT
    sk_id_curr,
    count(*) AS bureau_loan_count,
    count(*) FILTER (credit_active = 'Active') AS bureau_active_count,
    count(*) FILTER (credit_active = 'Closed') AS bureau_closed_count,
    count(*) FILTER (credit_active = 'Bad debt') AS bureau_bad_debt_count,
    count(*) FILTER (credit_day_overdue > 0 OR amt_credit_sum_overdue > 0) AS bureau_overdue_loan_count,
    max(credit_day_overdue) AS bureau_credit_day_overdue_max,
    avg(credit_day_overdue) AS bureau_credit_day_overdue_mean,
    max(days_credit) AS bureau_days_credit_recent,
    min(days_credit) AS bureau_days_credit_oldest,
    count(*) FILTER (days_credit_enddate > 0) AS bureau_enddate_future_count,
    coalesce(sum(amt_credit_sum), 0) AS bureau_amt_credit_sum_sum,
    avg(amt_credit_sum) AS bureau_amt_credit_sum_mean,
    max(amt_credit_sum) AS bureau_amt_credit_sum_max,
    coalesce(sum(amt_credit_sum_debt), 0) AS bureau_amt_debt_sum,
    avg(amt_credit_sum_debt) AS bureau_amt_debt_mean,
    coalesce(sum(amt_credit_sum_overdue), 0) AS bureau_amt_overdue_sum,
    max(amt_credit_sum_overdue) AS bureau_amt_overdue_max,
    coalesce(sum(cnt_credit_prolong), 0)::BIGINT AS bureau_credit_prolong_sum,
    avg(amt_credit_sum_debt / nullif(amt_credit_sum, 0)) AS bureau_debt_credit_ratio_mean,
    max(amt_credit_sum_debt / nullif(amt_credit_sum, 0)) AS bureau_debt_credit_ratio_max,
    bureau_active_count / bureau_loan_count AS bureau_active_rate,
    bureau_overdue_loan_count / bureau_loan_count AS bureau_overdue_rate,
    bureau_amt_debt_sum / nullif(bureau_amt_credit_sum_sum, 0) AS bureau_debt_to_credit_sum_ratio
FROM finite_bureau
WHERE sk_id_curr IS NOT NULL
GROUP BY sk_id_curr
