-- Every new applicant's champion score, red flags, route and place in that route's queue.
-- uses: customer_master, model_league_table, routed_decisions
WITH flagged AS (
    SELECT sk_id_curr, list_filter([
        if(round(cc_utilization_mean, 9) > 1, 'card_over_limit', NULL),
        if(round(prev_refusal_rate, 9) > 0.5, 'often_refused', NULL),
        if(round(inst_late_payment_rate, 9) > 0.5, 'often_late', NULL),
        if(round(app_annuity_income_ratio, 9) > 0.2, 'high_burden', NULL)
    ], lambda name: name IS NOT NULL) AS raised
    FROM customer_master
    WHERE is_train = 0
), champion AS (
    SELECT * FROM routed_decisions WHERE model_id IN (SELECT model_id FROM model_league_table WHERE league_rank = 1)
), cases AS (
    SELECT sk_id_curr, score, coalesce(decision, 'UNSCORED') AS score_band,
        coalesce(array_to_string(raised, ','), '') AS red_flags, len(raised)::INT AS flag_count,
        CASE
            WHEN red_flags NOT IN ('', 'high_burden') OR score_band = 'STRICT_REVIEW_OR_REJECT' THEN 'STRICT_REVIEW'
            WHEN score_band = 'AUTO_APPROVE' THEN 'FAST_TRACK'
            ELSE 'STANDARD_REVIEW'
        END AS route,
        score_band = 'STRICT_REVIEW_OR_REJECT' AND flag_count >= 2 AS high_priority
    FROM flagged LEFT JOIN champion USING (sk_id_curr)
)
SELECT *, row_number() OVER (PARTITION BY route ORDER BY score DESC NULLS LAST, sk_id_curr) AS queue_position
FROM cases
