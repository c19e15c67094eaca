-- The whole medal table after every message, compared with the one before.
WITH arrivals AS (
    SELECT "partition", "offset", kafka_timestamp, country_noc AS country, medal,
           row_number() OVER (ORDER BY kafka_timestamp, "partition", "offset") AS number
    FROM medal_messages_enriched
),
countries AS (SELECT country, min(number) AS entered FROM arrivals GROUP BY country),
tables AS (
    SELECT a."partition", a."offset", a.kafka_timestamp, a.number, c.country,
           sum((a.country IS NOT DISTINCT FROM c.country AND a.medal = 'Gold')::INTEGER) OVER w AS gold,
           sum((a.country IS NOT DISTINCT FROM c.country AND a.medal = 'Silver')::INTEGER) OVER w AS silver,
           sum((a.country IS NOT DISTINCT FROM c.country AND a.medal = 'Bronze')::INTEGER) OVER w AS bronze,
           c.entered
    FROM arrivals AS a CROSS JOIN countries AS c
    WINDOW w AS (PARTITION BY c.country ORDER BY a.number)
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY number ORDER BY gold + silver + bronze DESC, gold DESC, country NULLS LAST) AS rank
    FROM tables WHERE number >= entered
),
compared AS (SELECT *, lag(rank) OVER (PARTITION BY country ORDER BY number) AS previous_rank FROM ranked)
SELECT "partition", "offset", kafka_timestamp, country, previous_rank::INTEGER AS previous_rank, rank::INTEGER AS rank,
       gold::BIGINT AS gold, silver::BIGINT AS silver, bronze::BIGINT AS bronze, (gold + silver + bronze)::BIGINT AS total
FROM compared
WHERE rank IS DISTINCT FROM previous_rank
