-- The numeric model inputs with gaps replaced by the training median.
-- uses: model_input_cells
SELECT feature, labelled, outcome, value, fill_value, coalesce(value, fill_value) AS filled
FROM model_input_cells
JOIN (
    SELECT feature, median(value) AS fill_value FROM model_input_cells WHERE labelled AND NOT is_text GROUP BY 1
) USING (feature)
