-- One score per applicant from the five best models, plainly and weighted by their skill.
-- uses: model_league_table
SELECT sk_id_curr, count(*)::INT AS models_used, avg(score) AS mean_score,
    sum(score * greatest(roc_auc - 0.5, 0)) / nullif(sum(greatest(roc_auc - 0.5, 0)), 0) AS weighted_score
FROM model_scores JOIN model_league_table USING (model_id)
WHERE isfinite(score) AND league_rank <= 5 AND roc_auc IS NOT NULL
GROUP BY sk_id_curr
