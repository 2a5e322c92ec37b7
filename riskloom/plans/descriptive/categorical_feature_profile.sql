-- Distinct values, most frequent values and entropy of every text feature.
-- uses: master_cells
WITH counts AS (
    SELECT feature, label, count(*) AS n, n / sum(n) OVER (PARTITION BY feature) AS share
    FROM master_cells
    WHERE labelled AND is_text AND label IS NOT NULL
    GROUP BY feature, label
)
SELECT
    feature,
    sum(n)::BIGINT AS value_count,
    (SELECT count(*) FROM application_train) - sum(n)::BIGINT AS missing_count,
    count(*) AS unique_count,
    first(label ORDER BY n DESC, label) AS mode_value,
    max(n) AS mode_count,
    100 * max(share) AS mode_pct,
    sum(share * log2(1 / share)) AS entropy_bits,
    array_to_string(list(label || ' (' || n || ')' ORDER BY n DESC, label)[:3], ' | ') AS top3
FROM counts
GROUP BY feature
