-- Zeros, spread, tails, outliers and shape of every continuous feature of the training master.
-- uses: master_cells, master_statistics, feature_catalog
SELECT
    feature, value_count, master_statistics.missing_count, unique_count,
    count(*) FILTER (round(value, 9) = 0) AS zero_count,
    mean, std, std / nullif(mean, 0) AS cv,
    min_value, quantile_cont(value, 0.01) AS p1, quantile_cont(value, 0.05) AS p5, p25, p50, p75, p95,
    quantile_cont(value, 0.99) AS p99, max_value, p75 - p25 AS iqr, skewness, kurtosis,
    count(*) FILTER (
        round(value, 9) NOT BETWEEN round(p25 - 1.5 * (p75 - p25), 9) AND round(p75 + 1.5 * (p75 - p25), 9)
    ) AS outlier_count,
    CASE
        WHEN skewness IS NULL THEN 'unknown'
        WHEN abs(skewness) < 0.5 THEN 'symmetric'
        ELSE if(abs(skewness) < 1, 'moderate', 'strong') || if(skewness > 0, '_right', '_left')
    END AS shape
FROM master_statistics JOIN feature_catalog USING (feature) JOIN master_cells USING (feature)
WHERE feature_class = 'continuous' AND labelled
GROUP BY ALL
