-- Per roster sport: athletes with or without results, their events and medals.
SELECT r.sport,
       count(DISTINCT r.athlete_id) AS athletes,
       count(DISTINCT e.event_id) AS events,
       count(e.medal) AS medals
FROM athlete_roster r
LEFT JOIN athlete_events e ON e.athlete_id = r.athlete_id
GROUP BY r.sport
