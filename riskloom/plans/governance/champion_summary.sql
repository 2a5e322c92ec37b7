-- The headline figures of the best model.
-- uses: model_league_table, calibration_deciles, top_share_lift, review_policy_value, decision_bands
-- uses: fairness_gaps, period_backtest, score_stability_psi
SELECT *
FROM (SELECT model_id, roc_auc, pr_auc, ks FROM model_league_table WHERE league_rank = 1)
LEFT JOIN (
    SELECT model_id, sum(customers * abs(calibration_gap)) / sum(customers) AS ece FROM calibration_deciles GROUP BY 1
) USING (model_id)
LEFT JOIN (SELECT model_id, lift AS lift_top_10 FROM top_share_lift WHERE top_pct = 10) USING (model_id)
LEFT JOIN (
    SELECT model_id, first(policy ORDER BY policy_value DESC, policy) AS best_policy,
        max(policy_value) AS best_policy_value
    FROM review_policy_value
    GROUP BY 1
) USING (model_id)
LEFT JOIN (
    SELECT model_id, sum(customer_share) AS review_share, sum(default_share) AS review_default_capture
    FROM decision_bands
    WHERE decision <> 'AUTO_APPROVE'
    GROUP BY 1
) USING (model_id)
LEFT JOIN (SELECT model_id, max(parity_gap) AS max_parity_gap FROM fairness_gaps GROUP BY 1) USING (model_id)
LEFT JOIN (SELECT model_id, min(roc_auc) AS min_period_auc FROM period_backtest GROUP BY 1) USING (model_id)
LEFT JOIN (SELECT model_id, max(psi_total) AS score_psi FROM score_stability_psi GROUP BY 1) USING (model_id)
