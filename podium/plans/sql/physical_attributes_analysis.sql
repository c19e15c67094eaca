-- Per sport, medal and sex: height and weight statistics, BMI of the means and bands.
WITH g AS (
    SELECT
        sport, medal, sex,
        count(*) AS athlete_count,
        avg(height) AS avg_height,
        stddev_samp(height) AS stddev_height,
        avg(weight) AS avg_weight,
        stddev_samp(weight) AS stddev_weight,
        min(height) AS min_height,
        max(height) AS max_height,
        min(weight) AS min_weight,
        max(weight) AS max_weight
    FROM results_with_athletes
    WHERE height IS NOT NULL AND weight IS NOT NULL
    GROUP BY sport, medal, sex
)
SELECT *,
    TIMESTAMPTZ '{as_of}' AS created_at,
    round(avg_weight / ((avg_height / 100) * (avg_height / 100)), 1) AS avg_bmi,
    CASE WHEN avg_height >= 180 THEN 'Tall' WHEN avg_height >= 170 THEN 'Medium' ELSE 'Short' END AS height_category,
    CASE WHEN avg_weight >= 80 THEN 'Heavy' WHEN avg_weight >= 65 THEN 'Medium' ELSE 'Light' END AS weight_category
FROM g
