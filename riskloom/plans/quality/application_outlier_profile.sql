-- The tails of key application columns, with outliers on each side.
WITH features AS (
    SELECT amt_income_total, amt_credit, amt_annuity, ext_source_1, ext_source_2, ext_source_3,
        -days_birth / 365.25 AS age_years,
        -nullif(days_employed, 365243) / 365.25 AS employed_years,
        amt_credit / nullif(amt_income_total, 0) AS credit_income_ratio,
        amt_annuity / nullif(amt_income_total, 0) AS annuity_income_ratio
    FROM finite_application_train
), cells AS (
    SELECT * FROM features UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(*)))
), described AS (
    SELECT feature, count(value) AS value_count, count(*) - count(value) AS missing_count,
        avg(value) AS mean, stddev_samp(value) AS std, skewness(value) AS skewness, kurtosis(value) AS kurtosis,
        min(value) AS min_value, quantile_cont(value, 0.01) AS p1, quantile_cont(value, 0.05) AS p5,
        quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
        quantile_cont(value, 0.95) AS p95, quantile_cont(value, 0.99) AS p99,
        quantile_cont(value, 0.999) AS p999, max(value) AS max_value
    FROM cells
    GROUP BY feature
)
SELECT described.*,
    count(*) FILTER (value < p25 - 1.5 * (p75 - p25)) AS outliers_low,
    count(*) FILTER (value > p75 + 1.5 * (p75 - p25)) AS outliers_high
FROM described JOIN cells USING (feature)
WHERE value_count > 0
GROUP BY ALL
