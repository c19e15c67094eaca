-- One row of totals over the joined results.
SELECT
    count(DISTINCT athlete_id) AS total_unique_athletes,
    count(DISTINCT country_noc) AS total_countries,
    count(DISTINCT sport) AS total_sports,
    count(*) AS total_events,
    count(*) FILTER (WHERE is_medalist) AS total_medal_events,
    TIMESTAMPTZ '{as_of}' AS created_at,
    'athlete_results' AS dataset_name
FROM results_with_athletes
