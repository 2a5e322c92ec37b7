-- Coverage of each history, and the default percent with and without it.
-- uses: binary_flag_prevalence
SELECT feature AS history_flag, one_count AS customers_with_history, prevalence_pct AS coverage_pct,
    default_pct_one AS default_pct_with, default_pct_zero AS default_pct_without, diff_pp
FROM binary_flag_prevalence
WHERE starts_with(feature, 'has_')
