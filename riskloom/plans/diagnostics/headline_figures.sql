-- The dashboard's figures for the portfolio and for each band of the five core signals.
-- uses: customer_master, risk_signal_scores
WITH signals AS (
    SELECT *, unnest([
        {signal: 'app_credit_income_ratio', x: app_credit_income_ratio, edges: [1, 2, 4, 6, 10], has: 1},
        {signal: 'app_annuity_income_ratio', x: app_annuity_income_ratio, edges: [0.1, 0.2, 0.3, 0.4, 0.6], has: 1},
        {signal: 'prev_refusal_rate', x: prev_refusal_rate, edges: [0, 0.25, 0.5, 0.75], has: has_previous_application},
        {
            signal: 'inst_late_payment_rate', x: inst_late_payment_rate, edges: [0, 0.05, 0.2, 0.5],
            has: has_installment_history
        },
        {signal: 'cc_utilization_mean', x: cc_utilization_mean, edges: [0, 0.3, 0.7, 1], has: has_credit_card_history},
        {signal: 'portfolio', x: NULL, edges: [], has: 1}
    ], recursive := true)
    FROM customer_master JOIN risk_signal_scores USING (sk_id_curr)
)
SELECT signal,
    CASE
        WHEN signal = 'portfolio' THEN 'All'
        WHEN has = 0 THEN 'No history'
        WHEN x IS NULL THEN 'Missing'
        ELSE (1 + len([edge FOR edge IN edges IF edge < round(x, 9)]))::VARCHAR
    END AS band,
    count(*) AS customers, sum(target)::BIGINT AS defaults, avg(target) AS default_rate,
    avg(target) / (SELECT nullif(avg(target), 0) FROM application_train) AS risk_index,
    avg(amt_credit) AS avg_credit, avg(amt_annuity) AS avg_annuity,
    avg((inst_late_payment_count > 0)::INT) AS late_share,
    avg((bureau_overdue_loan_count > 0)::INT) AS overdue_share,
    avg((prev_refused_count > 0)::INT) AS refusal_share,
    avg((diag_risk_signal_group[1] = '3')::INT) AS high_risk_share,
    avg((diag_risk_signal_group[1] = '4')::INT) AS very_high_risk_share
FROM signals
GROUP BY signal, band
