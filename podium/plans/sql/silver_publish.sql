-- Rows written per silver table, and the event-year folders of the results.
SELECT 'athlete_bio' AS table_name, count(*) AS row_count, 0::BIGINT AS partitions FROM silver_athletes
UNION ALL
SELECT 'athlete_event_results', count(*), count(DISTINCT coalesce(event_year, -1)) FROM silver_results
