-- The result landing columns, unchanged, stamped with the load time and source name.
SELECT result_id, athlete_id, sport, medal, "timestamp", event_year, season,
       TIMESTAMPTZ '{as_of}' AS ingestion_timestamp, 'athlete_event_results.parquet' AS source_file
FROM athlete_event_results
