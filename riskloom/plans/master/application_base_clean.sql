-- The columns that cleaning changes or adds.
-- uses: cleaned_applications
SELECT sk_id_curr, is_train, target, code_gender, days_employed,
    code_gender_unknown_flag, days_employed_anom_flag, COLUMNS('^app_')
FROM cleaned_applications
