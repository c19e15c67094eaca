-- Athlete ids held by two or more bronze rows.
SELECT athlete_id, sum(copies)::BIGINT AS row_count, count(*) AS distinct_rows,
       count(DISTINCT ingestion_timestamp) AS loads
FROM (
    SELECT athlete_id, ingestion_timestamp, count(*) AS copies
    FROM athlete_bio
    WHERE athlete_id IS NOT NULL
    GROUP BY athlete_id, name, sex, country_noc, height, weight, sport, age, ingestion_timestamp, source_file
)
GROUP BY athlete_id
HAVING sum(copies) >= 2
