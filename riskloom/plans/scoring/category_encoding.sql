-- Every applicant's ordinal and one-hot codes, as learned from the labelled applicants.
-- uses: master_cells
WITH labels AS (
    SELECT applicant, labelled, feature, coalesce(label, 'Missing') AS category FROM master_cells WHERE is_text
), codes AS (
    SELECT feature, category, row_number() OVER (own ORDER BY category) - 1 AS ordinal, CASE
        WHEN frequent THEN count(*) FILTER (frequent) OVER (own ORDER BY category) - 1
        ELSE count(*) FILTER (frequent) OVER own
    END AS onehot
    FROM (SELECT feature, category, count(*) >= 50 AS frequent FROM labels WHERE labelled GROUP BY 1, 2)
    WINDOW own AS (PARTITION BY feature)
)
SELECT applicant AS sk_id_curr, labelled::INT AS is_train, feature,
    coalesce(ordinal, -1)::INT AS ordinal_code, onehot::INT AS onehot_index
FROM labels LEFT JOIN codes USING (feature, category)
