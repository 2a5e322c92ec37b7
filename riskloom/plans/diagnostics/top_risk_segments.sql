-- The 30 riskiest sizeable segments, and the 30 where action would matter most.
-- uses: segment_risk_index
SELECT list_name,
    (row_number() OVER (PARTITION BY list_name ORDER BY round(merit, 9) DESC, variable, segment))::INT AS list_rank,
    variable, segment, customer_count, default_customers, default_rate, risk_index, business_priority_score
FROM (
    SELECT *, 'highest_risk' AS list_name, risk_index AS merit FROM segment_risk_index WHERE customer_count >= 500
    UNION ALL
    SELECT *, 'business_priority', business_priority_score FROM segment_risk_index WHERE risk_difference > 0
)
QUALIFY list_rank <= 30
