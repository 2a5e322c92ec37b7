-- Late, short, missing and zero payments per period of 30 days in which they were due.
SELECT
    floor(days_instalment / 30)::INT AS due_period,
    count(*) AS payment_rows,
    count(*) FILTER (days_entry_payment > days_instalment) AS late_rows,
    count(*) FILTER (amt_payment < amt_instalment) AS underpaid_rows,
    count(*) FILTER (days_entry_payment IS NULL) AS missing_date_rows,
    count(*) FILTER (amt_instalment = 0) AS zero_instalment_rows,
    count(*) FILTER (amt_payment = 0) AS zero_payment_rows,
    100 * late_rows / payment_rows AS late_pct,
    100 * underpaid_rows / payment_rows AS underpaid_pct
FROM finite_installments_payments
GROUP BY 1
