-- The ROC area of every mix of the three best models, in steps of five percent.
-- uses: model_league_table, labelled_scores
WITH applicants AS (
    SELECT max(target) AS target, list(score ORDER BY league_rank) AS scores,
        list(model_id ORDER BY league_rank) AS models, unnest(range(0, 101, 5))::INT AS weight_1
    FROM labelled_scores JOIN model_league_table USING (model_id)
    WHERE league_rank <= 3
    GROUP BY sk_id_curr
    HAVING count(*) = 3
), blends AS (
    SELECT *, 100 - weight_1 - weight_2 AS weight_3,
        round((weight_1 * scores[1] + weight_2 * scores[2] + weight_3 * scores[3]) / 100, 9) AS blend
    FROM (SELECT *, unnest(range(0, 101 - weight_1, 5))::INT AS weight_2 FROM applicants)
), ranked AS (
    SELECT *, (rank() OVER upward + count(*) OVER upward) / 2 AS mid_rank
    FROM blends
    WINDOW upward AS (PARTITION BY weight_1, weight_2 ORDER BY blend)
), areas AS (
    SELECT weight_1, weight_2, weight_3, models[1] AS model_1, models[2] AS model_2, models[3] AS model_3,
        count(*) AS n,
        (sum(target * mid_rank) - sum(target) * (sum(target) + 1) / 2)
            / nullif(sum(target) * sum(1 - target), 0) AS roc_auc
    FROM ranked
    GROUP BY ALL
)
SELECT *, row_number() OVER (ORDER BY roc_auc DESC, weight_1 DESC, weight_2 DESC) = 1 AS is_best FROM areas
