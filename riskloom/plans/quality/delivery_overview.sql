-- Table sizes, history coverage, loans per customer, and the distortion of a raw one-to-many join.
-- uses: missing_value_profile, master_merge_audit
WITH profile AS (
    SELECT DISTINCT table_name AS subject, row_count::DOUBLE AS "rows", table_columns::DOUBLE AS "columns"
    FROM missing_value_profile
), coverage AS (
    SELECT source_table AS subject, customers_with_history AS customers, coverage_pct
    FROM master_merge_audit
    WHERE source_table <> 'bureau_balance'
), explosion AS (
    SELECT *, joined_default_pct - true_default_pct AS distortion_pp
    FROM (
        SELECT 'bureau' AS subject, count(*) AS joined_rows, count(DISTINCT sk_id_curr) AS customers,
            count(*) - (SELECT count(*) FROM application_train) AS extra_rows,
            (SELECT 100 * avg(target) FROM application_train) AS true_default_pct,
            100 * avg(target) AS joined_default_pct
        FROM application_train JOIN bureau USING (sk_id_curr)
    )
), loans AS (
    SELECT 'bureau' AS subject, count(*) AS customers, max(n) AS max, avg(n) AS mean,
        floor(median(n)) AS median, floor(quantile_cont(n, 0.95)) AS p95
    FROM (SELECT count(*) AS n FROM bureau WHERE sk_id_curr IS NOT NULL GROUP BY sk_id_curr)
)
SELECT 'profile' AS section, * FROM profile UNPIVOT (value FOR metric IN (COLUMNS(* EXCLUDE subject)))
UNION ALL SELECT 'coverage', * FROM coverage UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE subject)))
UNION ALL SELECT 'explosion', * FROM explosion UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE subject)))
UNION ALL SELECT 'loans', * FROM loans UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE subject)))
