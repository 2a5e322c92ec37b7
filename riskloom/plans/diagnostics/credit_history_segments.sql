-- Each labelled applicant's segments by outside loans, arrears, debt load and earlier refusals.
-- uses: customer_master
SELECT
    sk_id_curr,
    CASE
        WHEN has_bureau_history = 0 THEN 'No bureau history' WHEN bureau_active_count > 3 THEN '>3 active'
        WHEN bureau_active_count > 1 THEN '2-3 active' ELSE bureau_active_count || ' active'
    END AS diag_bureau_active_loan_group,
    CASE
        WHEN has_bureau_history = 0 THEN 'No bureau history' WHEN bureau_overdue_loan_count = 0 THEN 'No overdue'
        WHEN bureau_overdue_loan_count = 1 THEN '1 overdue loan' ELSE '>=2 overdue loans'
    END AS diag_bureau_overdue_group,
    CASE
        WHEN has_bureau_history = 0 THEN 'No bureau history' WHEN debt > 1 THEN '>100%'
        WHEN debt > 0.5 THEN '50%-100%' WHEN debt > 0.25 THEN '25%-50%' WHEN debt > 0 THEN '<=25%'
        ELSE 'No bureau debt'
    END AS diag_bureau_debt_credit_group,
    CASE
        WHEN has_previous_application = 0 THEN 'No previous application' WHEN refusals > 0.5 THEN '>50% refusal'
        WHEN refusals > 0.25 THEN '25%-50% refusal' WHEN refusals > 0 THEN '<=25% refusal' ELSE '0% refusal'
    END AS diag_previous_refusal_group
FROM (
    SELECT *, round(bureau_debt_to_credit_sum_ratio, 9) AS debt, round(prev_refusal_rate, 9) AS refusals
    FROM customer_master
    WHERE is_train = 1
)
