-- Rows served per table after a reload.
SELECT 'athlete_bio' AS table_name, count(*) AS row_count FROM athlete_roster
UNION ALL
SELECT 'athlete_events', count(*) FROM athlete_events
WHERE event_id NOT IN (SELECT event_id FROM report_orphan_events)
UNION ALL
SELECT 'medal_summary', count(*) FROM medal_rank_positions
