-- Each model's complete ROC and precision-recall curve, with 900 evenly spaced points marked.
-- uses: labelled_scores
WITH points AS (
    SELECT model_id, row_number() OVER downward - 1 AS point_index, curve_score AS threshold,
        (sum(sum(target)) OVER downward)::BIGINT AS tp, (sum(sum(1 - target)) OVER downward)::BIGINT AS fp
    FROM labelled_scores
    GROUP BY model_id, curve_score
    WINDOW downward AS (PARTITION BY model_id ORDER BY curve_score DESC)
), plotted AS (
    SELECT DISTINCT model_id, round(step * last / 899)::BIGINT AS point_index
    FROM (SELECT model_id, max(point_index) AS last, unnest(range(900)) AS step FROM points GROUP BY model_id)
)
SELECT points.*,
    tp / nullif(max(tp) OVER (PARTITION BY model_id), 0) AS recall,
    fp / nullif(max(fp) OVER (PARTITION BY model_id), 0) AS false_positive_rate,
    tp / (tp + fp) AS precision_rate,
    plotted.point_index IS NOT NULL AS in_plot
FROM points LEFT JOIN plotted USING (model_id, point_index)
