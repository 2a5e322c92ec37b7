-- Drift of every model's scores from the fitted population.
-- uses: split_stability
SELECT subject AS model_id, psi_fit_vs_validation, psi_fit_vs_test FROM split_stability WHERE kind = 'model'
