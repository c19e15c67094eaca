-- Gold, silver, bronze and the total of every medal value per result country.
SELECT country,
       sum(CASE WHEN medal = 'Gold' THEN "count" ELSE 0 END)::BIGINT AS gold,
       sum(CASE WHEN medal = 'Silver' THEN "count" ELSE 0 END)::BIGINT AS silver,
       sum(CASE WHEN medal = 'Bronze' THEN "count" ELSE 0 END)::BIGINT AS bronze,
       sum("count")::BIGINT AS total
FROM report_medal_counts
GROUP BY country
