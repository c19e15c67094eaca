-- Roster athletes with at least one medal row and their medal count.
SELECT r.athlete_id, r.name, r.country, r.sport, count(*) AS medal_count
FROM athlete_roster r
JOIN athlete_events e ON e.athlete_id = r.athlete_id
WHERE e.medal IS NOT NULL
GROUP BY r.athlete_id, r.name, r.country, r.sport
