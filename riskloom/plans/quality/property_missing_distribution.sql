-- How many building details applicants leave blank, and how default varies with it.
-- uses: cleaned_applications
WITH members AS (
    SELECT population, app_property_missing_count AS missing_count,
        app_property_any_missing_flag AS any_missing_flag, CASE WHEN population = 'train' THEN target END AS outcome
    FROM (SELECT *, unnest([if(is_train = 1, 'train', 'test'), 'all']) AS population FROM cleaned_applications)
), counts AS (
    SELECT population, missing_count, any_missing_flag, count(*) AS customers,
        100 * count(*) / sum(count(*)) OVER (PARTITION BY population) AS pct_of_population,
        100 * avg(outcome) AS default_pct
    FROM members
    GROUP BY 1, 2, 3
), flags AS (
    SELECT population, any_missing_flag, count(*) AS flag_customers, avg(missing_count) AS flag_mean_missing,
        median(missing_count) AS flag_median_missing, 100 * avg(outcome) AS flag_default_pct
    FROM members
    GROUP BY 1, 2
)
SELECT * FROM counts JOIN flags USING (population, any_missing_flag)
