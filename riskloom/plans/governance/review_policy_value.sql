-- The value of seven review policies per model, against approving everyone.
-- uses: labelled_scores, operating_points
WITH policies AS (
    SELECT model_id, unnest(['fixed_0_5', 'top_5', 'top_10', 'top_20', 'top_30']) AS policy,
        unnest([0.5::DOUBLE] || quantile_cont(metric_score, [0.95, 0.9, 0.8, 0.7])) AS threshold
    FROM labelled_scores
    GROUP BY model_id
    UNION ALL
    SELECT model_id, unnest(['best_f1', 'best_youden']), unnest([
        first(threshold ORDER BY 2 * tp / (tp + fp + all_bad) DESC, threshold),
        first(threshold ORDER BY tp * all_good - fp * all_bad DESC, threshold DESC)
    ])
    FROM operating_points
    GROUP BY model_id
), counts AS (
    SELECT policies.*,
        count(*) FILTER (metric_score >= threshold AND target = 1) AS tp,
        count(*) FILTER (metric_score >= threshold AND target = 0) AS fp,
        count(*) FILTER (metric_score < threshold AND target = 1) AS fn,
        count(*) FILTER (metric_score < threshold AND target = 0) AS tn
    FROM policies JOIN labelled_scores USING (model_id)
    GROUP BY ALL
)
SELECT *,
    2 * tp / (2 * tp + fp + fn) AS f1,
    tp / (tp + fn) - fp / (fp + tn) AS youden_j,
    (tp + fp) / (tp + fp + fn + tn) AS review_rate,
    tp / (tp + fn) AS recall,
    (tn - 10 * fn + 9.9 * tp - 1.1 * fp)::DOUBLE AS policy_value,
    policy_value - (tn + fp - 10 * (fn + tp)) AS uplift
FROM counts
WHERE tp + fn > 0 AND fp + tn > 0
