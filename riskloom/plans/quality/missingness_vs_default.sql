-- The default percent of applicants with and without a value in each column.
SELECT
    column_name,
    count(*) FILTER (absent) AS missing_count,
    100 * missing_count / count(*) AS missing_pct,
    100 * avg(outcome) FILTER (absent) AS default_pct_missing,
    100 * avg(outcome) FILTER (NOT absent) AS default_pct_present,
    default_pct_missing - default_pct_present AS diff_pp,
    coalesce(abs(diff_pp) >= 1.5, false) AS is_signal
FROM (SELECT target AS outcome, COLUMNS(*) IS NULL FROM finite_application_train)
UNPIVOT (absent FOR column_name IN (COLUMNS(* EXCLUDE outcome)))
GROUP BY column_name
HAVING missing_count > 0
