-- The scores that can be judged: as they are, and clipped for summary measures and for curves.
SELECT *,
    least(greatest(score, 1e-7), 1 - 1e-7) AS metric_score,
    least(greatest(score, 1e-6), 1 - 1e-6) AS curve_score
FROM model_scores
WHERE target IS NOT NULL AND isfinite(score)
