-- All encoded features ranked by their one-way F statistic between the target classes.
-- uses: filled_numbers, pooled_labels
WITH candidates AS (
    SELECT feature, '' AS level, outcome, filled AS x FROM filled_numbers WHERE labelled
    UNION ALL
    SELECT feature, level, outcome, (category = level)::INT
    FROM pooled_labels JOIN (SELECT DISTINCT feature, category AS level FROM pooled_labels) USING (feature)
), classes AS (
    SELECT feature, level, count(*) AS n, avg(x) AS mean, var_pop(x) AS variance, min(x) < max(x) AS varies,
        sum(sum(x)) OVER own / sum(count(*)) OVER own AS overall
    FROM candidates
    GROUP BY feature, level, outcome
    WINDOW own AS (PARTITION BY feature, level)
), tested AS (
    SELECT feature, level, CASE WHEN count(*) = 2 AND bool_or(varies)
        THEN sum(n * (mean - overall) ** 2) / (sum(n * variance) / (sum(n) - 2))
    END AS f_value
    FROM classes
    GROUP BY feature, level
)
SELECT *, (row_number() OVER (ORDER BY round(f_value, 4) DESC, feature, level))::INT AS feature_rank,
    feature_rank <= 120 AS selected
FROM tested
