-- Each customer's months in arrears on loans at other lenders.
WITH months AS (
    SELECT sk_id_curr, months_balance, coalesce(list_position(['1', '2', '3', '4', '5'], status), 0) AS level
    FROM bureau_balance JOIN bureau USING (sk_id_bureau)
    WHERE sk_id_curr IS NOT NULL
)
SELECT
    sk_id_curr,
    count(months_balance) AS bb_month_count,
    min(months_balance) AS bb_months_balance_min,
    max(months_balance) AS bb_months_balance_max,
    count(*) FILTER (level >= 1) AS bb_overdue_month_count,
    count(*) FILTER (level = 5) AS bb_bad_status_month_count,
    max(level) AS bb_max_status,
    bb_overdue_month_count / nullif(bb_month_count, 0) AS bb_overdue_month_rate,
    bb_bad_status_month_count / nullif(bb_month_count, 0) AS bb_bad_status_month_rate
FROM months
GROUP BY sk_id_curr
