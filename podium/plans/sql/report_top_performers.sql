-- The twenty (athlete, result country) groups with most medal rows.
SELECT e.athlete_id, r.name, r.sport, e.country, count(*) AS medal_count
FROM athlete_events e
JOIN athlete_roster r ON e.athlete_id = r.athlete_id
WHERE e.medal IS NOT NULL
GROUP BY e.athlete_id, r.name, r.sport, e.country
ORDER BY medal_count DESC, e.athlete_id ASC, e.country ASC NULLS LAST
LIMIT 20
