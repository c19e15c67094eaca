-- Running medal table per stored country over every enriched result message, ranked.
WITH g AS (
    SELECT country_noc AS country,
           count(*) FILTER (WHERE medal = 'Gold') AS gold,
           count(*) FILTER (WHERE medal = 'Silver') AS silver,
           count(*) FILTER (WHERE medal = 'Bronze') AS bronze
    FROM medal_messages_enriched
    GROUP BY country_noc
)
SELECT country, gold, silver, bronze, gold + silver + bronze AS total,
       row_number() OVER (ORDER BY gold + silver + bronze DESC, gold DESC, country ASC NULLS LAST)::INTEGER AS rank
FROM g
