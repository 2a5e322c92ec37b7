-- Size and default rate of the cells of six crossed pairs of segments.
-- uses: diagnostic_dataset
WITH labels AS (
    SELECT * FROM (SELECT sk_id_curr, target, COLUMNS('^diag_')::VARCHAR FROM diagnostic_dataset)
    UNPIVOT (level FOR variable IN (COLUMNS('^diag_')))
), pairs (row_variable, column_variable) AS (
    VALUES
        ('diag_credit_income_group', 'diag_annuity_income_group'),
        ('diag_credit_income_group', 'diag_late_payment_group'),
        ('diag_late_payment_group', 'diag_underpayment_group'),
        ('diag_bureau_active_loan_group', 'diag_previous_refusal_group'),
        ('diag_bureau_debt_credit_group', 'diag_previous_refusal_group'),
        ('diag_credit_history_signal_score', 'diag_payment_behavior_signal_score')
)
SELECT row_variable, column_variable, down.level AS row_level, across.level AS column_level,
    count(*) AS customer_count, avg(down.target) AS default_rate
FROM pairs
JOIN labels AS down ON down.variable = row_variable
JOIN labels AS across ON across.variable = column_variable AND across.sk_id_curr = down.sk_id_curr
GROUP BY ALL
