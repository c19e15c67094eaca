-- Medals per country over all silver results, and over the last version of each result alone.
WITH versions AS (
    SELECT r.medal, a.country_noc,
           row_number() OVER (
               PARTITION BY r.result_id
               ORDER BY r.ingestion_timestamp DESC, r.athlete_id, r.medal NULLS LAST
           ) = 1 AS latest,
           a.athlete_id IS NOT NULL AS known
    FROM silver_results r LEFT JOIN silver_athletes a ON r.athlete_id = a.athlete_id
), counted AS (
    SELECT country_noc,
           count(*) FILTER (medal = 'Gold') AS published_gold,
           count(*) FILTER (medal = 'Silver') AS published_silver,
           count(*) FILTER (medal = 'Bronze') AS published_bronze,
           count(*) FILTER (latest AND medal = 'Gold') AS gold,
           count(*) FILTER (latest AND medal = 'Silver') AS silver,
           count(*) FILTER (latest AND medal = 'Bronze') AS bronze
    FROM versions WHERE known GROUP BY country_noc
), summed AS (
    SELECT *, published_gold + published_silver + published_bronze AS published_total, gold + silver + bronze AS total
    FROM counted
)
SELECT country_noc, published_gold, published_silver, published_bronze, published_total,
       row_number() OVER (ORDER BY published_total DESC, published_gold DESC, country_noc NULLS LAST) AS published_rank,
       gold, silver, bronze, total,
       row_number() OVER (ORDER BY total DESC, gold DESC, country_noc NULLS LAST) AS rank
FROM summed
