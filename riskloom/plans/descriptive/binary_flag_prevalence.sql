-- How common each 0/1 feature of the training master is, and the default percent with and without it.
-- uses: master_cells
SELECT
    feature,
    count(*) FILTER (value = 1) AS one_count,
    count(*) FILTER (value = 0) AS zero_count,
    count(*) - count(value) AS missing_count,
    100 * avg(value) AS prevalence_pct,
    100 * avg(outcome) FILTER (value = 1) AS default_pct_one,
    100 * avg(outcome) FILTER (value = 0) AS default_pct_zero,
    default_pct_one - default_pct_zero AS diff_pp
FROM master_cells
WHERE labelled AND NOT is_text AND feature NOT IN ('sk_id_curr', 'target')
GROUP BY feature
HAVING one_count + zero_count = count(value)
