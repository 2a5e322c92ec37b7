-- Range, gaps and positive values of all day and month offsets.
-- uses: raw_cells
SELECT
    table_name,
    column_name,
    min(value) AS min_value,
    max(value) AS max_value,
    count(*) - count(value) AS missing_count,
    count(value) AS value_count,
    count(*) FILTER (value > 0) AS positive_count,
    100 * positive_count / nullif(value_count, 0) AS positive_pct,
    count(*) FILTER (value = 0) AS zero_count
FROM (SELECT *, content::INT AS value FROM raw_cells WHERE regexp_matches(column_name, 'days|months'))
GROUP BY table_name, column_name
