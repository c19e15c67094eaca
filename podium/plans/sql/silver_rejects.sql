-- Bronze rows that the silver tables leave out, with the first reason that applies.
WITH athletes AS (
    SELECT athlete_id, ingestion_timestamp, source_file,
           CASE WHEN trim(name, ' ') NOT IN ('', 'nan') THEN trim(name, ' ') END AS name,
           CASE trim(sex, ' ') WHEN '' THEN NULL WHEN 'nan' THEN NULL
                WHEN 'M' THEN 'Male' WHEN 'male' THEN 'Male' WHEN 'F' THEN 'Female' WHEN 'female' THEN 'Female'
                ELSE trim(sex, ' ') END AS sex,
           CASE WHEN trim(country_noc, ' ') NOT IN ('', 'nan') THEN trim(country_noc, ' ') END AS country_noc,
           CASE WHEN height BETWEEN 100 AND 250 AND NOT isnan(height) THEN height END AS height,
           CASE WHEN weight BETWEEN 30 AND 200 AND NOT isnan(weight) THEN weight END AS weight,
           CASE WHEN trim(sport, ' ') NOT IN ('', 'nan') THEN trim(sport, ' ') END AS sport,
           CASE WHEN age BETWEEN 12 AND 50 THEN age END AS age
    FROM athlete_bio
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY athlete_id
        ORDER BY ingestion_timestamp DESC, name ASC NULLS LAST, sex ASC NULLS LAST, country_noc ASC NULLS LAST,
                 height ASC NULLS LAST, weight ASC NULLS LAST, sport ASC NULLS LAST, age ASC NULLS LAST, source_file ASC NULLS LAST
    ) AS rn
    FROM athletes
)
SELECT 'athlete_bio' AS table_name, NULL::BIGINT AS result_id, athlete_id,
       CASE WHEN athlete_id IS NULL THEN 'no athlete_id' WHEN rn > 1 THEN 'superseded'
            WHEN name IS NULL THEN 'no name' ELSE 'no sex' END AS reason,
       ingestion_timestamp, source_file
FROM ranked
WHERE athlete_id IS NULL OR rn > 1 OR name IS NULL OR sex IS NULL
UNION ALL
SELECT 'athlete_event_results', result_id, athlete_id,
       CASE WHEN athlete_id IS NULL THEN 'no athlete_id' ELSE 'no sport' END, ingestion_timestamp, source_file
FROM athlete_event_results
WHERE athlete_id IS NULL OR sport IS NULL OR trim(sport, ' ') IN ('', 'nan')
