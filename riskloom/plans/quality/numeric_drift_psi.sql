-- The population stability index of numeric application columns, from labelled to new applicants.
WITH sides AS (
    SELECT true AS train, * FROM finite_application_train
    UNION ALL BY NAME SELECT false AS train, * FROM finite_application_test
), cells AS (
    SELECT train, feature, raw, CASE WHEN feature <> 'days_employed' OR raw <> 365243 THEN raw END AS value
    FROM (
        SELECT train, amt_income_total, amt_credit, amt_annuity, amt_goods_price, region_population_relative,
            own_car_age, COLUMNS('^(cnt|days|def|ext_source)_')::DOUBLE
        FROM sides
    ) UNPIVOT INCLUDE NULLS (raw FOR feature IN (COLUMNS(* EXCLUDE train)))
), features AS (
    SELECT feature,
        100 * avg((raw IS NULL)::INT) FILTER (train) AS train_missing_pct,
        100 * avg((raw IS NULL)::INT) FILTER (NOT train) AS test_missing_pct,
        avg(value) FILTER (train) AS train_mean,
        avg(value) FILTER (NOT train) AS test_mean,
        least(count(DISTINCT value) FILTER (train), count(DISTINCT value) FILTER (NOT train)) > 1 AS varied,
        list(value ORDER BY value) FILTER (train AND value IS NOT NULL) AS sorted
    FROM cells
    GROUP BY feature
), cuts AS (
    SELECT feature, CASE
        WHEN len(edges) >= 3 THEN edges[2:-2]
        ELSE [edges[1] + (edges[-1] - edges[1]) * step / 10 FOR step IN range(1, 10)]
    END AS cuts
    FROM (SELECT feature, decile_edges(sorted) AS edges FROM features)
), bins AS (
    SELECT feature, len([cut FOR cut IN cuts IF cut < value]) AS bin,
        count(*) FILTER (train) AS expected, count(*) FILTER (NOT train) AS actual
    FROM cells JOIN cuts USING (feature)
    WHERE value IS NOT NULL
    GROUP BY 1, 2
), shares AS (
    SELECT feature,
        coalesce(nullif(expected, 0) / sum(expected) OVER (PARTITION BY feature), 0.0001) AS e,
        coalesce(nullif(actual, 0) / sum(actual) OVER (PARTITION BY feature), 0.0001) AS a
    FROM bins
)
SELECT features.* EXCLUDE (varied, sorted), CASE WHEN varied THEN total END AS psi, CASE
    WHEN psi < 0.10 THEN 'low' WHEN psi < 0.25 THEN 'medium' WHEN psi >= 0.25 THEN 'high' ELSE 'not_available'
END AS psi_level
FROM features LEFT JOIN (SELECT feature, sum((a - e) * ln(a / e)) AS total FROM shares GROUP BY 1) USING (feature)
