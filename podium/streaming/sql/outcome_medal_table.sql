-- Medal table per outcome country, each event id counted once by its earliest record.
WITH f AS (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY "partition", "offset") AS rn
    FROM result_outcomes_unified
),
g AS (
    SELECT country,
           count(*) FILTER (WHERE medal = 'Gold') AS gold,
           count(*) FILTER (WHERE medal = 'Silver') AS silver,
           count(*) FILTER (WHERE medal = 'Bronze') AS bronze
    FROM f
    WHERE rn = 1 AND medal IN ('Gold', 'Silver', 'Bronze')
    GROUP BY country
)
SELECT country, gold, silver, bronze, gold + silver + bronze AS total,
       row_number() OVER (ORDER BY gold + silver + bronze DESC, gold DESC, country ASC NULLS LAST)::INTEGER AS rank
FROM g
