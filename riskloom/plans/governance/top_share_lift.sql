-- The defaults caught in each model's riskiest 5, 10, 20 and 30 percent.
-- uses: labelled_scores
WITH ordered AS (
    SELECT *, row_number() OVER (own ORDER BY metric_score DESC, sk_id_curr) AS place,
        count(*) OVER own AS n, sum(target) OVER own AS defaults
    FROM labelled_scores
    WINDOW own AS (PARTITION BY model_id)
)
SELECT model_id, top_pct, count(*) AS top_count, sum(target)::BIGINT AS top_defaults, avg(target) AS precision_rate,
    sum(target) / greatest(defaults, 1) AS recall, avg(target) / nullif(defaults / n, 0) AS lift
FROM (SELECT *, unnest([5, 10, 20, 30]) AS top_pct FROM ordered)
WHERE (place - 1) * 100 < n * top_pct
GROUP BY model_id, top_pct, n, defaults
