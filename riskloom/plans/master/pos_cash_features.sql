-- Each customer's shop and cash loans.
SELECT
    sk_id_curr,
    count(months_balance) AS pos_month_count,
    count(DISTINCT sk_id_prev) AS pos_prev_count,
    max(months_balance) AS pos_months_balance_recent,
    min(months_balance) AS pos_months_balance_oldest,
    count(*) FILTER (name_contract_status = 'Active') AS pos_active_month_count,
    count(*) FILTER (name_contract_status = 'Completed') AS pos_completed_month_count,
    count(*) FILTER (name_contract_status = 'Demand') AS pos_demand_month_count,
    count(*) FILTER (sk_dpd > 0) AS pos_dpd_month_count,
    count(*) FILTER (sk_dpd_def > 0) AS pos_dpd_def_month_count,
    max(sk_dpd) AS pos_sk_dpd_max,
    avg(sk_dpd) AS pos_sk_dpd_mean,
    max(sk_dpd_def) AS pos_sk_dpd_def_max,
    avg(sk_dpd_def) AS pos_sk_dpd_def_mean,
    avg(cnt_instalment) AS pos_cnt_instalment_mean,
    max(cnt_instalment) AS pos_cnt_instalment_max,
    avg(cnt_instalment_future) AS pos_cnt_instalment_future_mean,
    min(cnt_instalment_future) AS pos_cnt_instalment_future_min,
    count(*) FILTER (cnt_instalment_future > cnt_instalment) AS pos_future_gt_total_count,
    pos_dpd_month_count / nullif(pos_month_count, 0) AS pos_dpd_month_rate,
    pos_dpd_def_month_count / nullif(pos_month_count, 0) AS pos_dpd_def_month_rate
FROM finite_pos_cash_balance
WHERE sk_id_curr IS NOT NULL
GROUP BY sk_id_curr
