-- The default rate by number of warning signals.
-- uses: risk_signal_scores
SELECT diag_risk_signal_score AS signal_count, count(*) AS customers, sum(target)::BIGINT AS defaults,
    avg(target) AS default_rate, avg(target) / (SELECT nullif(avg(target), 0) FROM application_train) AS lift
FROM risk_signal_scores JOIN application_train USING (sk_id_curr)
GROUP BY diag_risk_signal_score
