-- Result ids held by two or more bronze rows; exact repeats have one distinct row.
SELECT result_id, sum(copies)::BIGINT AS row_count, count(*) AS distinct_rows, count(*) = 1 AS exact_repeat
FROM (
    SELECT result_id, count(*) AS copies
    FROM athlete_event_results
    GROUP BY result_id, athlete_id, sport, medal, "timestamp", event_year, season, ingestion_timestamp, source_file
)
GROUP BY result_id
HAVING sum(copies) >= 2
