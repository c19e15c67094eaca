-- Medal rows per medal value over all countries.
SELECT medal, sum("count")::BIGINT AS total FROM report_medal_counts GROUP BY medal
