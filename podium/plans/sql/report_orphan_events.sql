-- Results whose athlete id is missing from the roster.
SELECT event_id, athlete_id, event_name, event_date
FROM athlete_events e
WHERE athlete_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM athlete_roster r WHERE r.athlete_id = e.athlete_id)
