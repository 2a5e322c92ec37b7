-- One row per applicant and model input: the master and its model features, without constant columns.
-- uses: master_cells, model_input_features
WITH cells AS (
    SELECT * FROM master_cells WHERE feature NOT IN ('sk_id_curr', 'target')
    UNION ALL
    SELECT sk_id_curr, is_train = 1, target, feature, false, value::VARCHAR, value
    FROM model_input_features UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS('^ml_')))
)
SELECT * FROM cells
WHERE feature IN (SELECT feature FROM cells WHERE labelled GROUP BY feature HAVING count(DISTINCT [label]) > 1)
