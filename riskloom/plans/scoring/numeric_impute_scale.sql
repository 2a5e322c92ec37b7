-- Fill values and scales of the numeric model inputs, and their effect on new applicants.
-- uses: filled_numbers
SELECT
    feature,
    fill_value,
    count(*) FILTER (labelled AND value IS NULL) AS train_filled,
    count(*) FILTER (NOT labelled AND value IS NULL) AS test_filled,
    avg(filled) FILTER (labelled) AS center,
    if(count(DISTINCT filled) FILTER (labelled) > 1, stddev_pop(filled) FILTER (labelled), 1) AS spread,
    coalesce(nullif(max(abs(filled)) FILTER (labelled), 0), 1) AS max_abs,
    (avg(filled) FILTER (NOT labelled) - center) / spread AS test_mean_standardised,
    max(abs(filled)) FILTER (NOT labelled) / max_abs AS test_max_scaled
FROM filled_numbers
GROUP BY feature, fill_value
