-- Each labelled applicant's segments by late and short payments, card use and shop loan arrears.
-- uses: customer_master
SELECT
    sk_id_curr,
    CASE
        WHEN has_installment_history = 0 THEN 'No installment history' WHEN late > 0.3 THEN 'Late >30%'
        WHEN late > 0.1 THEN 'Late 10%-30%' WHEN late > 0 THEN 'Late <=10%' ELSE 'No late payment'
    END AS diag_late_payment_group,
    CASE
        WHEN has_installment_history = 0 THEN 'No installment history' WHEN short > 0.3 THEN 'Underpay >30%'
        WHEN short > 0.1 THEN 'Underpay 10%-30%' WHEN short > 0 THEN 'Underpay <=10%' ELSE 'No underpayment'
    END AS diag_underpayment_group,
    CASE
        WHEN has_installment_history = 0 THEN 'No installment history' WHEN paid IS NULL THEN 'Unknown'
        WHEN paid > 1.05 THEN '>105% paid' WHEN paid > 1 THEN 'Full/near full paid'
        WHEN paid > 0.8 THEN '80%-100% paid' ELSE '<80% paid'
    END AS diag_payment_ratio_group,
    CASE
        WHEN has_credit_card_history = 0 THEN 'No credit card history' WHEN used IS NULL THEN 'Unknown'
        WHEN used > 1 THEN '>100%' WHEN used > 0.7 THEN '70%-100%' WHEN used > 0.3 THEN '30%-70%'
        WHEN used > 0 THEN '<=30%' ELSE 'Zero/no utilization'
    END AS diag_cc_utilization_group,
    CASE
        WHEN has_pos_cash_history = 0 THEN 'No POS/CASH history'
        WHEN pos_dpd_month_count > 0 THEN 'Has POS DPD' ELSE 'No POS DPD'
    END AS diag_pos_dpd_group
FROM (
    SELECT *, round(inst_late_payment_rate, 9) AS late, round(inst_underpayment_rate, 9) AS short,
        round(inst_payment_ratio_mean, 9) AS paid, round(cc_utilization_mean, 9) AS used
    FROM customer_master
    WHERE is_train = 1
)
