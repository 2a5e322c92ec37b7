-- The population stability index of text application columns, from labelled to new applicants.
WITH sides AS (
    SELECT true AS train, * FROM application_train UNION ALL BY NAME SELECT false AS train, * FROM application_test
), counts AS (
    SELECT feature, coalesce(raw, 'Missing') AS category,
        count(*) FILTER (train) AS expected, count(*) FILTER (NOT train) AS actual,
        count(*) FILTER (train AND raw IS NULL) AS train_nulls,
        count(*) FILTER (NOT train AND raw IS NULL) AS test_nulls
    FROM (SELECT train, code_gender, occupation_type, organization_type, COLUMNS('^(name|flag_own)_') FROM sides)
    UNPIVOT INCLUDE NULLS (raw FOR feature IN (COLUMNS(* EXCLUDE train)))
    GROUP BY 1, 2
), shares AS (
    SELECT *,
        coalesce(nullif(expected, 0) / sum(expected) OVER (PARTITION BY feature), 0.0001) AS e,
        coalesce(nullif(actual, 0) / sum(actual) OVER (PARTITION BY feature), 0.0001) AS a
    FROM counts
)
SELECT feature,
    100 * sum(train_nulls) / nullif(sum(expected), 0) AS train_missing_pct,
    100 * sum(test_nulls) / nullif(sum(actual), 0) AS test_missing_pct,
    100 * max(expected) / nullif(sum(expected), 0) AS train_top_pct,
    100 * max(actual) / nullif(sum(actual), 0) AS test_top_pct,
    CASE WHEN sum(expected) * sum(actual) > 0 THEN sum((a - e) * ln(a / e)) END AS psi,
    CASE
        WHEN psi < 0.10 THEN 'low' WHEN psi < 0.25 THEN 'medium' WHEN psi >= 0.25 THEN 'high' ELSE 'not_available'
    END AS psi_level
FROM shares
GROUP BY feature
