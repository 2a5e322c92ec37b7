-- What a full run and both kinds of restart must report about the stored master.
-- uses: customer_master
SELECT run_mode, run_mode = 'full' AS master_built, * EXCLUDE run_mode
FROM (
    SELECT
        unnest(['full', 'skip_master', 'raw_missing']) AS run_mode,
        count(*) AS master_rows,
        271 AS master_columns,
        count(target) AS n_applications,
        count(*) FILTER (target = 1) AS n_default,
        avg(target) AS baseline_default_rate,
        count(*) FILTER (is_train = 1 AND greatest(*COLUMNS('^has_')) = 0) AS n_without_history
    FROM customer_master
)
