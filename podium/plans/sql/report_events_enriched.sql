-- Complete result rows (medal may be NULL), upper-cased text, year and month.
SELECT event_id, athlete_id, upper(event_name) AS event_name, event_date, result, medal, upper(country) AS country,
       created_at, year(event_date)::INTEGER AS year, month(event_date)::INTEGER AS month
FROM athlete_events
WHERE event_id IS NOT NULL AND athlete_id IS NOT NULL AND event_name IS NOT NULL AND event_date IS NOT NULL
  AND result IS NOT NULL AND country IS NOT NULL AND created_at IS NOT NULL
