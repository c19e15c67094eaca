-- Cumulative medal ranking of countries after each day on which results arrived.
WITH rows AS (SELECT CAST(kafka_timestamp AS DATE) AS ranking_date, country_noc AS country, medal FROM medal_messages_enriched),
days AS (SELECT DISTINCT ranking_date FROM rows),
totals AS (
    SELECT d.ranking_date, r.country,
           count(*) FILTER (WHERE medal = 'Gold') AS gold,
           count(*) FILTER (WHERE medal = 'Silver') AS silver,
           count(*) FILTER (WHERE medal = 'Bronze') AS bronze
    FROM days d JOIN rows r ON r.ranking_date <= d.ranking_date
    GROUP BY d.ranking_date, r.country
),
ranked AS (
    SELECT *, gold + silver + bronze AS total,
           CAST(row_number() OVER (PARTITION BY ranking_date
                                   ORDER BY gold + silver + bronze DESC, gold DESC, country ASC NULLS LAST) AS INTEGER) AS rank
    FROM totals
)
SELECT ranking_date, country, gold, silver, bronze, total, rank,
       lag(rank) OVER (PARTITION BY country ORDER BY ranking_date) - rank AS rank_change
FROM ranked
