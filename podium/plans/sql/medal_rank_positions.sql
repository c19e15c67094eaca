-- Position of each country within its medal value.
SELECT country, medal, "count",
       row_number() OVER (PARTITION BY medal ORDER BY "count" DESC, country ASC NULLS LAST)::INTEGER AS rank_position
FROM report_medal_counts
