-- Class, source, gaps and distinct values of every column of the training master.
-- uses: master_cells
SELECT
    feature,
    CASE
        WHEN feature = 'sk_id_curr' THEN 'id'
        WHEN feature = 'target' THEN 'target'
        WHEN is_text THEN 'categorical'
        WHEN bool_or(value NOT IN (0, 1)) THEN 'continuous'
        ELSE 'binary'
    END AS feature_class,
    CASE regexp_extract(feature, '^[a-z]+_')
        WHEN 'cc_' THEN 'CC' WHEN 'bb_' THEN 'Bureau_Balance' WHEN 'bureau_' THEN 'Bureau' WHEN 'pos_' THEN 'POS'
        WHEN 'inst_' THEN 'Inst' WHEN 'prev_' THEN 'Prev' WHEN 'app_' THEN 'App' ELSE 'Other'
    END AS source_group,
    count(*) - count(label) AS missing_count,
    100 * missing_count / count(*) AS missing_pct,
    if(is_text, count(DISTINCT label), count(DISTINCT round(value, 9))) AS unique_count,
    unique_count + (missing_count > 0)::INT <= 1 AS is_constant
FROM master_cells
WHERE labelled
GROUP BY feature, is_text
