-- Columns and gaps of the training master by source.
-- uses: feature_catalog
SELECT source_group, count(*) AS column_count, count(*) FILTER (missing_count > 0) AS columns_with_missing,
    avg(missing_pct) AS avg_missing_pct, max(missing_pct) AS max_missing_pct
FROM feature_catalog
GROUP BY source_group
