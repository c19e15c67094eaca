-- Per athlete: tally, distinct sports, mean measurements, efficiency and tier.
WITH g AS (
    SELECT
        athlete_id, name, sex, country_noc,
        count(*) AS total_events,
        count(DISTINCT sport) AS sports_participated,
        count(*) FILTER (WHERE medal = 'Gold') AS gold_medals,
        count(*) FILTER (WHERE medal = 'Silver') AS silver_medals,
        count(*) FILTER (WHERE medal = 'Bronze') AS bronze_medals,
        count(*) FILTER (WHERE is_medalist) AS total_medals,
        avg(height) AS height,
        avg(weight) AS weight,
        max(data_quality_score) AS data_quality_score
    FROM results_with_athletes
    GROUP BY athlete_id, name, sex, country_noc
)
SELECT *,
    TIMESTAMPTZ '{as_of}' AS created_at,
    round((total_medals::DOUBLE / nullif(total_events, 0))::VARCHAR::DECIMAL(38, 20), 3)::DOUBLE AS medal_efficiency,
    CASE WHEN gold_medals >= 3 THEN 'Elite'
         WHEN total_medals >= 3 THEN 'High Performer'
         WHEN total_medals >= 1 THEN 'Medalist'
         ELSE 'Participant' END AS performance_category
FROM g
