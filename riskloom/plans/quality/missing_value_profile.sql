-- Gaps in every raw column, with a summary per table.
-- uses: raw_cells
WITH profile AS (
    SELECT table_name, column_name, count(*) AS row_count, count(*) - count(content) AS missing_count,
        100 * missing_count / row_count AS missing_pct
    FROM raw_cells
    GROUP BY table_name, column_name
)
SELECT *,
    count(*) OVER own AS table_columns,
    count(*) FILTER (missing_count > 0) OVER own AS table_columns_with_missing,
    avg(missing_pct) OVER own AS table_avg_missing_pct,
    max(missing_pct) OVER own AS table_max_missing_pct
FROM profile
WINDOW own AS (PARTITION BY table_name)
