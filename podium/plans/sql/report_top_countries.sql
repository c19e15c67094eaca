-- The ten result countries with most medal rows.
SELECT country, sum("count")::BIGINT AS total_medals
FROM report_medal_counts
GROUP BY country
ORDER BY total_medals DESC, country ASC NULLS LAST
LIMIT 10
