-- Non-NULL share of every bronze result column against 0.8.
WITH c AS (
    SELECT count(*) AS total_rows,
           count(result_id) AS result_id, count(athlete_id) AS athlete_id, count(sport) AS sport,
           count(medal) AS medal, count("timestamp") AS "timestamp", count(event_year) AS event_year,
           count(season) AS season, count(ingestion_timestamp) AS ingestion_timestamp,
           count(source_file) AS source_file
    FROM athlete_event_results
),
u AS (UNPIVOT c ON COLUMNS(* EXCLUDE (total_rows)) INTO NAME column_name VALUE non_null)
SELECT column_name, total_rows, non_null,
       CASE WHEN total_rows > 0 THEN non_null::DOUBLE / total_rows END AS completeness,
       coalesce(non_null::DOUBLE / nullif(total_rows, 0) >= 0.8, false) AS passes
FROM u
