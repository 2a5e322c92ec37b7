-- The models ranked by discrimination, with their probability accuracy.
-- uses: labelled_scores, operating_points
WITH curves AS (
    SELECT model_id, sum(good * (tp - bad / 2)) / max(all_bad * all_good) AS roc_auc,
        sum(bad / all_bad * tp / (tp + fp)) FILTER (all_good > 0) AS pr_auc,
        max(abs(tp / all_bad - fp / all_good)) AS ks
    FROM operating_points
    GROUP BY model_id
), errors AS (
    SELECT model_id, count(*) AS n, avg(target) AS event_rate, nullif(nullif(event_rate, 0), 1) AS p,
        -avg(ln(if(target = 1, metric_score, 1 - metric_score))) AS log_loss,
        avg((target - metric_score) ** 2) AS brier
    FROM labelled_scores
    GROUP BY model_id
)
SELECT model_id, (row_number() OVER (ORDER BY roc_auc DESC, pr_auc DESC, model_id))::INT AS league_rank,
    n, event_rate, roc_auc, 2 * roc_auc - 1 AS gini, pr_auc, ks, log_loss, brier,
    1 + log_loss / (p * ln(p) + (1 - p) * ln(1 - p)) AS pseudo_r2
FROM curves JOIN errors USING (model_id)
