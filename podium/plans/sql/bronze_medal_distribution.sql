-- Rows per raw medal value in bronze results.
SELECT medal, count(*) AS row_count FROM athlete_event_results GROUP BY medal
