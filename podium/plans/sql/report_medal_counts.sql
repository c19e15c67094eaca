-- Medal rows per result country and exact medal value.
SELECT country, medal, count(*) AS count FROM athlete_events WHERE medal IS NOT NULL GROUP BY country, medal
