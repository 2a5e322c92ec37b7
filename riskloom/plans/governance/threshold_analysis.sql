-- Each model's confusion matrix and classification measures at twelve cut-offs.
-- uses: labelled_scores
WITH cutoffs AS (
    SELECT *, level_pct / 100 AS threshold FROM (
        SELECT model_id, 'probability' AS threshold_type, unnest([5, 10, 15, 20, 25, 30, 40, 50]) AS level_pct
        FROM labelled_scores
        GROUP BY model_id
    )
    UNION ALL
    SELECT model_id, 'top_percentile', unnest([5, 10, 20, 30]),
        unnest(quantile_cont(curve_score, [0.95, 0.9, 0.8, 0.7]))
    FROM labelled_scores
    GROUP BY model_id
), counts AS (
    SELECT cutoffs.*,
        count(*) FILTER (curve_score >= threshold AND target = 1) AS tp,
        count(*) FILTER (curve_score >= threshold AND target = 0) AS fp,
        count(*) FILTER (curve_score < threshold AND target = 1) AS fn,
        count(*) FILTER (curve_score < threshold AND target = 0) AS tn
    FROM cutoffs JOIN labelled_scores USING (model_id)
    GROUP BY ALL
)
SELECT *,
    (tp + fp) / (tp + fp + fn + tn) AS flagged_rate,
    (tp + tn) / (tp + fp + fn + tn) AS accuracy,
    (tp / greatest(tp + fn, 1) + tn / nullif(tn + fp, 0)) / 2 AS balanced_accuracy,
    tp / greatest(tp + fp, 1) AS precision_rate,
    tp / greatest(tp + fn, 1) AS recall,
    tn / nullif(tn + fp, 0) AS specificity,
    tn / nullif(tn + fn, 0) AS npv,
    2 * tp / greatest(2 * tp + fp + fn, 1) AS f1,
    (tp * tn - fp * fn) / greatest(sqrt((tp + fp)::DOUBLE * (tp + fn) * (tn + fp) * (tn + fn)), 1) AS mcc
FROM counts
