-- Drift of every numeric master feature from the fitted population.
-- uses: split_stability
SELECT subject AS feature, fit_values, psi_fit_vs_validation, psi_fit_vs_test
FROM split_stability
WHERE kind = 'feature'
