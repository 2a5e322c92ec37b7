-- The text model inputs of the labelled applicants, with categories of under 100 rows pooled.
-- uses: model_input_cells
SELECT feature, outcome, if(count(*) OVER (PARTITION BY feature, named) < 100, 'Other rare', named) AS category
FROM (SELECT *, coalesce(label, 'Missing') AS named FROM model_input_cells WHERE labelled AND is_text)
