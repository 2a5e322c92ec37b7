-- Nulls, distinct values and repeats of every id column.
-- uses: raw_cells
SELECT
    table_name,
    column_name AS key_column,
    count(*) AS row_count,
    count(*) - count(content) AS null_count,
    100 * null_count / row_count AS null_pct,
    count(DISTINCT content) AS unique_count,
    row_count - unique_count AS duplicate_rows,
    row_count / nullif(unique_count, 0) AS rows_per_unique,
    duplicate_rows = 0 AS is_unique
FROM raw_cells
WHERE starts_with(column_name, 'sk_id_')
GROUP BY table_name, column_name
