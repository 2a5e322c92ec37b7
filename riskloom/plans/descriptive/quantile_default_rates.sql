-- The default rate across the quintiles of six key risk features.
-- uses: master_cells
WITH cells AS (
    SELECT * FROM master_cells
    WHERE labelled AND value IS NOT NULL AND feature IN (
        'app_credit_income_ratio', 'app_annuity_income_ratio', 'app_age_years',
        'ext_source_2', 'ext_source_3', 'bureau_debt_to_credit_sum_ratio'
    )
), quintiles AS (
    SELECT feature, list_distinct(quantile_cont(value, [0, 0.2, 0.4, 0.6, 0.8, 1])) AS edges FROM cells GROUP BY 1
)
SELECT feature, greatest(1, len([edge FOR edge IN edges IF edge < value]))::INT AS quantile_bin,
    count(*) AS customers, avg(outcome) AS default_rate, min(value) AS feature_min, max(value) AS feature_max
FROM cells JOIN quintiles USING (feature)
GROUP BY 1, 2
