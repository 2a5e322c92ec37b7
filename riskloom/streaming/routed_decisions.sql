-- The decision for every new applicant's score, by cut-offs fixed on the validation split.
WITH cutoffs AS (
    SELECT model_id, quantile_cont(score, 0.7) AS review_cutoff, quantile_cont(score, 0.9) AS strict_cutoff
    FROM finite_model_scores
    WHERE split_name = 'validation'
    GROUP BY model_id
)
SELECT model_id, sk_id_curr, score, review_cutoff, strict_cutoff, CASE
    WHEN score >= strict_cutoff THEN 'STRICT_REVIEW_OR_REJECT'
    WHEN score >= review_cutoff THEN 'MANUAL_REVIEW'
    WHEN score < review_cutoff THEN 'AUTO_APPROVE'
    ELSE 'UNSCORED'
END AS decision
FROM finite_model_scores LEFT JOIN cutoffs USING (model_id)
WHERE split_name = 'test'
