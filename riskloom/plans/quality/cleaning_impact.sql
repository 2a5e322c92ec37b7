-- How many raw rows each cleaning rule touches.
WITH applications AS (
    SELECT days_employed = 365243 AS days_employed_sentinel,
        code_gender = 'XNA' AS gender_xna,
        amt_annuity IS NULL AS annuity_missing,
        entrances_avg + elevators_avg + apartments_avg + livingarea_avg IS NULL
            OR wallsmaterial_mode IS NULL AS property_missing
    FROM finite_application_train
), earlier AS (
    SELECT COLUMNS('^(days_(first|last|termination).*)$') = 365243 AS "\1_sentinel" FROM previous_application
), tests AS (
    SELECT 'application_train' AS table_name, *
        FROM applications UNPIVOT INCLUDE NULLS (hit FOR rule_name IN (COLUMNS(*)))
    UNION ALL SELECT 'previous_application', *
        FROM earlier UNPIVOT INCLUDE NULLS (hit FOR rule_name IN (COLUMNS(*)))
    UNION ALL SELECT 'credit_card_balance', 'zero_credit_limit', amt_credit_limit_actual = 0
        FROM credit_card_balance
)
SELECT rule_name, table_name, count(*) FILTER (hit) AS affected_rows, count(*) AS total_rows,
    100 * affected_rows / total_rows AS affected_pct
FROM tests
GROUP BY rule_name, table_name
