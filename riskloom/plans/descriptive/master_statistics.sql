-- The standard description of every numeric column of the training master.
-- uses: master_cells
WITH cells AS (
    SELECT feature, value, value - avg(value) OVER (PARTITION BY feature) AS deviation
    FROM master_cells
    WHERE labelled AND NOT is_text AND feature <> 'sk_id_curr'
)
SELECT
    feature,
    count(value) AS value_count,
    count(*) - count(value) AS missing_count,
    100 * missing_count / count(*) AS missing_pct,
    avg(value) AS mean,
    stddev_samp(value) AS std,
    min(value) AS min_value,
    quantile_cont(value, 0.25) AS p25,
    quantile_cont(value, 0.5) AS p50,
    quantile_cont(value, 0.75) AS p75,
    quantile_cont(value, 0.95) AS p95,
    max(value) AS max_value,
    CASE WHEN value_count >= 3 THEN if(min_value = max_value, 0, skewness(deviation)) END AS skewness,
    CASE WHEN value_count >= 4 THEN if(min_value = max_value, 0, kurtosis(deviation)) END AS kurtosis,
    coalesce(sum(value), 0) AS sum_value
FROM cells
GROUP BY feature
