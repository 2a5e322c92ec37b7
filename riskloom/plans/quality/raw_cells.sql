-- One row per cell of the eight raw tables, as text.
WITH cells AS (
    SELECT 'application_train' AS table_name, [*COLUMNS(*)] AS cells
        FROM (SELECT [alias(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM finite_application_train)
    UNION ALL SELECT 'application_test', [*COLUMNS(*)]
        FROM (SELECT [alias(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM finite_application_test)
    UNION ALL SELECT 'bureau', [*COLUMNS(*)]
        FROM (SELECT [alias(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM finite_bureau)
    UNION ALL SELECT 'bureau_balance', [*COLUMNS(*)]
        FROM (SELECT [alias(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM bureau_balance)
    UNION ALL SELECT 'previous_application', [*COLUMNS(*)]
        FROM (SELECT [alias(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM finite_previous_application)
    UNION ALL SELECT 'pos_cash_balance', [*COLUMNS(*)]
        FROM (SELECT [alias(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM finite_pos_cash_balance)
    UNION ALL SELECT 'installments_payments', [*COLUMNS(*)]
        FROM (SELECT [alias(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM finite_installments_payments)
    UNION ALL SELECT 'credit_card_balance', [*COLUMNS(*)]
        FROM (SELECT [alias(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM finite_credit_card_balance)
)
SELECT table_name, cell[1] AS column_name, cell[2] AS content
FROM (SELECT table_name, unnest(cells) AS cell FROM cells)
