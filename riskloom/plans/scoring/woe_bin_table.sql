-- The bins of every model input with their weight of evidence.
-- uses: model_input_cells, pooled_labels
WITH numbers AS (
    SELECT feature, outcome, round(value, 9) AS x FROM model_input_cells WHERE labelled AND NOT is_text
), deciles AS (
    SELECT feature, decile_edges(sorted) AS edges
    FROM (SELECT feature, list(x ORDER BY x) AS sorted FROM numbers WHERE x IS NOT NULL GROUP BY feature)
), binned AS (
    SELECT feature, outcome, CASE
        WHEN x IS NULL THEN 'Missing'
        WHEN len(edges) < 3 THEN (dense_rank() OVER (PARTITION BY feature ORDER BY x))::VARCHAR
        ELSE greatest(1, len([edge FOR edge IN edges IF edge < x]))::VARCHAR
    END AS bin_label
    FROM numbers JOIN deciles USING (feature)
    UNION ALL
    SELECT * FROM pooled_labels
)
SELECT *, if(customers = 1, 0, ln(
    ((defaults + 0.5) / (sum(defaults) OVER own + 1))
    / ((customers - defaults + 0.5) / (sum(customers - defaults) OVER own + 1))
)) AS woe
FROM (SELECT feature, bin_label, count(*) AS customers, sum(outcome)::BIGINT AS defaults FROM binned GROUP BY 1, 2)
WINDOW own AS (PARTITION BY feature)
