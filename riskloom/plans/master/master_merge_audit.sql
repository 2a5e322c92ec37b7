-- What each of the six history joins does to the applicants.
WITH applicants AS (
    SELECT sk_id_curr FROM application_train UNION ALL SELECT sk_id_curr FROM application_test
), history AS (
    SELECT 'bureau' AS source_table, sk_id_curr, [sk_id_bureau] AS record FROM bureau
    UNION ALL SELECT 'bureau_balance', sk_id_curr, [sk_id_bureau, months_balance]
        FROM bureau_balance LEFT JOIN bureau USING (sk_id_bureau)
    UNION ALL SELECT 'previous_application', sk_id_curr, [sk_id_prev] FROM previous_application
    UNION ALL SELECT 'pos_cash_balance', sk_id_curr, [sk_id_prev, months_balance] FROM pos_cash_balance
    UNION ALL SELECT 'installments_payments', sk_id_curr, [sk_id_prev, num_instalment_number]
        FROM installments_payments
    UNION ALL SELECT 'credit_card_balance', sk_id_curr, [sk_id_prev, months_balance] FROM credit_card_balance
)
SELECT
    source_table,
    count(*) AS input_rows,
    count(DISTINCT sk_id_curr) AS aggregated_customers,
    count(*) - count(DISTINCT record) AS repeated_key_rows,
    (SELECT count(*) FROM applicants) AS rows_before,
    (SELECT count(*) FROM applicants) AS rows_after,
    (SELECT count(DISTINCT sk_id_curr) FROM applicants) AS unique_after,
    count(DISTINCT applicants.sk_id_curr) AS customers_with_history,
    100 * count(DISTINCT applicants.sk_id_curr) / (SELECT count(*) FROM applicants) AS coverage_pct
FROM history LEFT JOIN applicants USING (sk_id_curr)
GROUP BY source_table
