-- Per result sport: reach, rows by sex, medals and competitiveness.
WITH g AS (
    SELECT
        sport,
        count(DISTINCT athlete_id) AS total_athletes,
        count(DISTINCT country_noc) AS countries_represented,
        count(*) AS total_events,
        count(*) FILTER (WHERE sex = 'Male') AS male_participants,
        count(*) FILTER (WHERE sex = 'Female') AS female_participants,
        count(*) FILTER (WHERE is_medalist) AS total_medals,
        avg(height) AS avg_height,
        avg(weight) AS avg_weight
    FROM results_with_athletes
    GROUP BY sport
)
SELECT *,
    TIMESTAMPTZ '{as_of}' AS created_at,
    round((male_participants::DOUBLE / nullif(total_athletes, 0))::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS gender_ratio_male,
    round((female_participants::DOUBLE / nullif(total_athletes, 0))::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS gender_ratio_female,
    round((countries_represented * 100.0 / nullif(total_athletes, 0))::DOUBLE::VARCHAR::DECIMAL(38, 20), 1)::DOUBLE AS competitiveness_score
FROM g
