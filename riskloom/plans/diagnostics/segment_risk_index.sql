-- Every segment's default rate against the portfolio's.
-- uses: diagnostic_dataset
WITH segments AS (
    SELECT variable, segment, count(*) AS customer_count, sum(target)::BIGINT AS default_customers,
        sum(count(*)) OVER own AS everyone, sum(sum(target)) OVER own AS all_defaults
    FROM (SELECT target, COLUMNS('_(group|type)$') FROM diagnostic_dataset)
    UNPIVOT (segment FOR variable IN (COLUMNS(* EXCLUDE target)))
    GROUP BY variable, segment
    WINDOW own AS (PARTITION BY variable)
)
SELECT
    variable, segment, customer_count, default_customers,
    default_customers / customer_count AS default_rate,
    customer_count / everyone AS customer_share,
    default_customers / nullif(all_defaults, 0) AS default_contribution_share,
    default_rate / nullif(all_defaults / everyone, 0) AS risk_index,
    default_rate - all_defaults / everyone AS risk_difference,
    if(risk_difference > 0, default_customers * risk_difference, 0) AS business_priority_score,
    (customer_count < 500)::INT AS small_sample_flag
FROM segments
