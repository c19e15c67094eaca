-- Non-NULL share of every bronze athlete column against 0.8.
WITH c AS (
    SELECT count(*) AS total_rows,
           count(athlete_id) AS athlete_id, count(name) AS name, count(sex) AS sex,
           count(country_noc) AS country_noc, count(height) AS height, count(weight) AS weight,
           count(sport) AS sport, count(age) AS age, count(ingestion_timestamp) AS ingestion_timestamp,
           count(source_file) AS source_file
    FROM athlete_bio
),
u AS (UNPIVOT c ON COLUMNS(* EXCLUDE (total_rows)) INTO NAME column_name VALUE non_null)
SELECT column_name, total_rows, non_null,
       CASE WHEN total_rows > 0 THEN non_null::DOUBLE / total_rows END AS completeness,
       coalesce(non_null::DOUBLE / nullif(total_rows, 0) >= 0.8, false) AS passes
FROM u
