-- The stability indexes of master features and of model scores, from the fit split to the two later ones.
-- uses: master_cells
WITH samples AS (
    SELECT 'feature' AS kind, feature AS subject, split_name, round(value, 9) AS x
    FROM master_cells JOIN (SELECT DISTINCT sk_id_curr AS applicant, split_name FROM model_scores) USING (applicant)
    WHERE NOT is_text AND feature NOT IN ('sk_id_curr', 'target', 'is_train')
    UNION ALL
    SELECT 'model', model_id, split_name, score FROM model_scores WHERE isfinite(score)
), sampled AS (
    SELECT kind, subject, count(x) FILTER (split_name = 'fit') AS fit_values,
        count(DISTINCT x) FILTER (split_name = 'validation') > 1 AS validation_varies,
        count(DISTINCT x) FILTER (split_name = 'test') > 1 AS test_varies,
        list(x ORDER BY x) FILTER (split_name = 'fit' AND x IS NOT NULL) AS sorted
    FROM samples
    GROUP BY kind, subject
), subjects AS (
    SELECT * EXCLUDE sorted, decile_edges(sorted) AS edges FROM sampled
), cuts AS (
    SELECT kind, subject, CASE
        WHEN len(edges) >= 3 THEN edges[2:-2]
        ELSE [edges[1] + (edges[-1] - edges[1]) * step / 10 FOR step IN range(1, 10)]
    END AS cuts
    FROM subjects
), bins AS (
    SELECT kind, subject, len([cut FOR cut IN cuts IF cut < x]) AS bin, count(x) FILTER (split_name = 'fit') AS f,
        count(x) FILTER (split_name = 'validation') AS v, count(x) FILTER (split_name = 'test') AS t
    FROM samples JOIN cuts USING (kind, subject)
    GROUP BY 1, 2, 3
), shares AS (
    SELECT kind, subject,
        coalesce(nullif(COLUMNS('^[fvt]$'), 0) / sum(COLUMNS('^[fvt]$')) OVER (PARTITION BY kind, subject), 0.0001)
    FROM bins
)
SELECT kind, subject, fit_values,
    sum((v - f) * ln(v / f)) FILTER (len(edges) > 1 AND validation_varies) AS psi_fit_vs_validation,
    sum((t - f) * ln(t / f)) FILTER (len(edges) > 1 AND test_varies) AS psi_fit_vs_test
FROM subjects JOIN shares USING (kind, subject)
GROUP BY ALL
