-- Defaults and others at, and at or above, each distinct score of each model.
-- uses: labelled_scores
SELECT model_id, metric_score AS threshold, sum(target) AS bad, sum(1 - target) AS good,
    sum(bad) OVER downward AS tp, sum(good) OVER downward AS fp,
    nullif(sum(bad) OVER own, 0) AS all_bad, nullif(sum(good) OVER own, 0) AS all_good
FROM labelled_scores
GROUP BY model_id, metric_score
WINDOW own AS (PARTITION BY model_id), downward AS (PARTITION BY model_id ORDER BY metric_score DESC)
