-- The features that model training adds to the master.
-- uses: customer_master
WITH extended AS (
    SELECT *,
        list_avg([ext_source_1, ext_source_2, ext_source_3]) AS ml_ext_source_mean,
        least(ext_source_1, ext_source_2, ext_source_3) AS ml_ext_source_min,
        greatest(ext_source_1, ext_source_2, ext_source_3) AS ml_ext_source_max,
        list_stddev_samp([ext_source_1, ext_source_2, ext_source_3]) AS ml_ext_source_std,
        (3 - list_count([ext_source_1, ext_source_2, ext_source_3]))::INT AS ml_ext_source_missing_count,
        amt_credit / nullif(amt_income_total, 0) AS ml_credit_income_ratio,
        amt_annuity / nullif(amt_income_total, 0) AS ml_annuity_income_ratio,
        amt_goods_price / nullif(amt_credit, 0) AS ml_goods_credit_ratio,
        amt_annuity / nullif(amt_credit, 0) AS ml_annuity_credit_ratio
    FROM customer_master
), gaps AS (
    SELECT sk_id_curr, (count(*) FILTER (absent))::INT AS ml_missing_count
    FROM (SELECT sk_id_curr, COLUMNS(* EXCLUDE (sk_id_curr, target)) IS NULL FROM extended)
    UNPIVOT (absent FOR feature IN (COLUMNS(* EXCLUDE sk_id_curr)))
    GROUP BY sk_id_curr
)
SELECT sk_id_curr, is_train, target, COLUMNS('^ml_'), ml_missing_count / 278 AS ml_missing_rate
FROM extended JOIN gaps USING (sk_id_curr)
