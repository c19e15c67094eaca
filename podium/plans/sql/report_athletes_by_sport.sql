-- Roster athletes per sport.
SELECT sport, count(*) AS athlete_count FROM athlete_roster GROUP BY sport
