-- Products of outside scores and burdens, each category's share of labelled applicants, and more history statistics.
-- uses: cleaned_applications, model_input_features
WITH categories AS (
    SELECT * FROM (
        SELECT sk_id_curr, is_train,
            coalesce(COLUMNS('^(name|flag_own|weekday)_|_(gender|type)$|(remont|type|material|state)_mode'), 'Missing')
        FROM cleaned_applications
    ) UNPIVOT (category FOR feature IN (COLUMNS(* EXCLUDE (sk_id_curr, is_train))))
), shares AS (
    SELECT * FROM (
        SELECT sk_id_curr, 'freq_' || feature AS feature,
            sum(is_train) OVER (PARTITION BY feature, category) / (SELECT count(*) FROM application_train) AS share
        FROM categories
    ) PIVOT (max(share) FOR feature IN (
        freq_name_contract_type, freq_code_gender, freq_flag_own_car, freq_flag_own_realty, freq_name_type_suite,
        freq_name_income_type, freq_name_education_type, freq_name_family_status, freq_name_housing_type,
        freq_occupation_type, freq_weekday_appr_process_start, freq_organization_type, freq_fondkapremont_mode,
        freq_housetype_mode, freq_wallsmaterial_mode, freq_emergencystate_mode
    ))
), loans AS (
    SELECT sk_id_curr, avg(days_credit) AS bureau_days_credit_mean,
        avg(amt_credit_sum_overdue) AS bureau_amt_overdue_mean
    FROM finite_bureau GROUP BY sk_id_curr
), earlier AS (
    SELECT sk_id_curr, max(amt_credit / nullif(amt_application, 0)) AS prev_credit_application_ratio_max
    FROM finite_previous_application GROUP BY sk_id_curr
), months AS (
    SELECT sk_id_curr, stddev_samp(months_balance) AS pos_months_balance_std FROM pos_cash_balance GROUP BY sk_id_curr
)
SELECT sk_id_curr,
    ext_source_1 * ext_source_2 AS ext_source_1_x_2,
    ext_source_1 * ext_source_3 AS ext_source_1_x_3,
    ext_source_2 * ext_source_3 AS ext_source_2_x_3,
    ml_ext_source_mean * ml_credit_income_ratio AS ext_mean_x_credit_burden,
    ml_ext_source_min * ml_annuity_income_ratio AS ext_min_x_annuity_burden,
    app_employed_years / nullif(app_age_years, 0) AS employed_age_ratio,
    shares.* EXCLUDE (sk_id_curr), loans.* EXCLUDE (sk_id_curr), earlier.* EXCLUDE (sk_id_curr),
    months.* EXCLUDE (sk_id_curr)
FROM cleaned_applications
JOIN model_input_features USING (sk_id_curr)
JOIN shares USING (sk_id_curr)
LEFT JOIN loans USING (sk_id_curr)
LEFT JOIN earlier USING (sk_id_curr)
LEFT JOIN months USING (sk_id_curr)
