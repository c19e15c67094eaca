-- Medal table per country from distinct ceremony places (earliest record of each).
WITH f AS (
    SELECT *, row_number() OVER (PARTITION BY ceremony_id, place ORDER BY "partition", "offset") AS rn
    FROM ceremony_podium_rows
),
g AS (
    SELECT country,
           count(*) FILTER (WHERE place = 'gold') AS gold,
           count(*) FILTER (WHERE place = 'silver') AS silver,
           count(*) FILTER (WHERE place = 'bronze') AS bronze
    FROM f
    WHERE rn = 1
    GROUP BY country
)
SELECT country, gold, silver, bronze, gold + silver + bronze AS total,
       row_number() OVER (ORDER BY gold + silver + bronze DESC, gold DESC, silver DESC, country ASC NULLS LAST)::INTEGER AS rank
FROM g
