-- The ten latest results of roster athletes.
SELECT e.event_id, e.event_name, r.name, r.country, e.result, e.medal, e.event_date
FROM athlete_events e
JOIN athlete_roster r ON e.athlete_id = r.athlete_id
ORDER BY e.event_date DESC NULLS LAST, e.event_id DESC
LIMIT 10
