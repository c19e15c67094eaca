-- Per country: reach, tally, mean measurements, ratios and a total medal rank.
WITH g AS (
    SELECT
        country_noc,
        count(DISTINCT athlete_id) AS total_athletes,
        count(DISTINCT sport) AS sports_represented,
        count(*) AS total_events,
        count(*) FILTER (WHERE medal = 'Gold') AS gold_medals,
        count(*) FILTER (WHERE medal = 'Silver') AS silver_medals,
        count(*) FILTER (WHERE medal = 'Bronze') AS bronze_medals,
        count(*) FILTER (WHERE is_medalist) AS total_medals,
        avg(height) AS avg_height,
        avg(weight) AS avg_weight
    FROM results_with_athletes
    GROUP BY country_noc
)
SELECT *,
    TIMESTAMPTZ '{as_of}' AS created_at,
    round((total_medals::DOUBLE / nullif(total_athletes, 0))::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS medals_per_athlete,
    round((gold_medals::DOUBLE / (total_medals + 1))::VARCHAR::DECIMAL(38, 20), 3)::DOUBLE AS gold_medal_ratio,
    row_number() OVER (ORDER BY total_medals DESC, gold_medals DESC, country_noc ASC NULLS LAST)::INTEGER AS medal_rank
FROM g
