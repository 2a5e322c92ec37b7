-- One row per applicant with all six history summaries. Counts and sums are 0 without history.
-- uses: cleaned_applications, bureau_features, bureau_balance_features, previous_application_features
-- uses: pos_cash_features, installment_features, credit_card_features
WITH joined AS (
    SELECT * FROM cleaned_applications
    LEFT JOIN (SELECT *, 1 AS has_bureau_history FROM bureau_features) USING (sk_id_curr)
    LEFT JOIN (SELECT *, 1 AS has_bureau_balance_history FROM bureau_balance_features) USING (sk_id_curr)
    LEFT JOIN (SELECT *, 1 AS has_previous_application FROM previous_application_features) USING (sk_id_curr)
    LEFT JOIN (SELECT *, 1 AS has_pos_cash_history FROM pos_cash_features) USING (sk_id_curr)
    LEFT JOIN (SELECT *, 1 AS has_installment_history FROM installment_features) USING (sk_id_curr)
    LEFT JOIN (SELECT *, 1 AS has_credit_card_history FROM credit_card_features) USING (sk_id_curr)
)
SELECT if(regexp_matches(alias(COLUMNS(*)), '_count|_sum|^has_'), coalesce(COLUMNS(*), '0'), COLUMNS(*)) FROM joined
