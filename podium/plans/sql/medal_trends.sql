-- Per games year and country: tally, athletes and change against the previous year with rows.
WITH g AS (
    SELECT
        event_year,
        country_noc,
        count(*) FILTER (WHERE medal = 'Gold') AS gold_medals,
        count(*) FILTER (WHERE medal = 'Silver') AS silver_medals,
        count(*) FILTER (WHERE medal = 'Bronze') AS bronze_medals,
        count(*) FILTER (WHERE is_medalist) AS total_medals,
        count(DISTINCT athlete_id) AS athletes_count
    FROM results_with_athletes
    WHERE event_year IS NOT NULL
    GROUP BY event_year, country_noc
),
p AS (
    SELECT *,
        TIMESTAMPTZ '{as_of}' AS created_at,
        lag(total_medals) OVER (PARTITION BY country_noc ORDER BY event_year) AS prev_year_medals
    FROM g
)
SELECT *,
    round(((total_medals - prev_year_medals) * 100.0 / nullif(prev_year_medals, 0))::DOUBLE::VARCHAR::DECIMAL(38, 20), 1)::DOUBLE AS medal_growth
FROM p
