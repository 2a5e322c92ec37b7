-- The history rows that break each plausibility rule.
WITH outside_loans AS (
    SELECT COLUMNS('^(credit_day_overdue|amt_.*)$') < 0 AS "\1_negative",
        amt_credit_sum_debt > amt_credit_sum AS debt_over_credit,
        credit_active = 'Bad debt' AS bad_debt
    FROM finite_bureau
), applications AS (
    SELECT COLUMNS('^(amt_.*)$') < 0 AS "\1_negative",
        COLUMNS('^(amt_.*)$') = 0 AS "\1_zero",
        COLUMNS('^(days_(first|last|termination).*)$') = 365243 AS "\1_365243"
    FROM finite_previous_application
), shop_loans AS (
    SELECT COLUMNS('^(cnt_instalment|sk_dpd.*)$') < 0 AS "\1_negative",
        cnt_instalment_future > cnt_instalment AS future_over_total,
        sk_dpd_def > sk_dpd AS def_over_dpd
    FROM finite_pos_cash_balance
), payments AS (
    SELECT COLUMNS('^(days_entry_payment|amt_payment)$') IS NULL AS "\1_missing",
        COLUMNS('^(amt_.*)$') < 0 AS "\1_negative",
        COLUMNS('^(amt_.*)$') = 0 AS "\1_zero",
        days_entry_payment > days_instalment AS late,
        amt_payment < amt_instalment AS underpaid
    FROM finite_installments_payments
), cards AS (
    SELECT COLUMNS('^(amt_balance|amt_total_receivable|sk_dpd.*)$') < 0 AS "\1_negative",
        amt_credit_limit_actual = 0 AS amt_credit_limit_actual_zero,
        amt_balance > 0 AND amt_credit_limit_actual = 0 AS balance_without_limit,
        amt_balance / nullif(amt_credit_limit_actual, 0) > 1 AS over_limit,
        sk_dpd_def > sk_dpd AS def_over_dpd
    FROM finite_credit_card_balance
), tests AS (
    SELECT 'bureau' AS table_name, *
        FROM outside_loans UNPIVOT INCLUDE NULLS (hit FOR check_name IN (COLUMNS(*)))
    UNION ALL SELECT 'previous_application', *
        FROM applications UNPIVOT INCLUDE NULLS (hit FOR check_name IN (COLUMNS(*)))
    UNION ALL SELECT 'pos_cash_balance', *
        FROM shop_loans UNPIVOT INCLUDE NULLS (hit FOR check_name IN (COLUMNS(*)))
    UNION ALL SELECT 'installments_payments', *
        FROM payments UNPIVOT INCLUDE NULLS (hit FOR check_name IN (COLUMNS(*)))
    UNION ALL SELECT 'credit_card_balance', *
        FROM cards UNPIVOT INCLUDE NULLS (hit FOR check_name IN (COLUMNS(*)))
)
SELECT
    table_name,
    check_name,
    CASE
        WHEN ends_with(check_name, '365243') THEN 'high'
        WHEN check_name IN ('late', 'underpaid') THEN 'signal'
        ELSE 'review'
    END AS severity,
    count(*) FILTER (hit) AS match_count,
    count(*) AS total_rows,
    100 * match_count / total_rows AS match_pct
FROM tests
GROUP BY table_name, check_name
