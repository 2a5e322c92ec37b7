-- One row per applicant and column of the master, with the cell as text and, if it is one, as a number.
-- uses: customer_master
SELECT applicant, labelled, outcome, feature, cell.is_text, cell.label,
    CASE WHEN NOT cell.is_text THEN try_cast(cell.label AS DOUBLE) END AS value
FROM (
    SELECT sk_id_curr AS applicant, is_train = 1 AS labelled, target AS outcome,
        {is_text: typeof(COLUMNS(*)) = 'VARCHAR', label: COLUMNS(*)::VARCHAR}
    FROM customer_master
) UNPIVOT (cell FOR feature IN (COLUMNS(* EXCLUDE (applicant, labelled, outcome))))
