-- Profile versions per athlete with their period of validity, from the cleaned rows of all loads.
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
    WHERE athlete_id IS NOT NULL
),
loads AS (
    SELECT * FROM athletes
    QUALIFY row_number() OVER (
        PARTITION BY athlete_id, ingestion_timestamp
        ORDER BY name ASC NULLS LAST, sex ASC NULLS LAST, country_noc ASC NULLS LAST, height ASC NULLS LAST,
                 weight ASC NULLS LAST, sport ASC NULLS LAST, age ASC NULLS LAST, source_file ASC NULLS LAST
    ) = 1
),
marked AS (
    SELECT *, md5(concat_ws('|', coalesce(name, '-'), name IS NULL, coalesce(sex, '-'), sex IS NULL,
                            coalesce(country_noc, '-'), country_noc IS NULL, coalesce(height, -1), coalesce(weight, -1),
                            coalesce(sport, '-'), sport IS NULL, coalesce(age, -1))) AS profile
    FROM loads
),
changes AS (
    SELECT * FROM marked
    QUALIFY coalesce(profile <> lag(profile) OVER (PARTITION BY athlete_id ORDER BY ingestion_timestamp), true)
)
SELECT athlete_id,
       CAST(row_number() OVER w AS INTEGER) AS version,
       name, sex, country_noc, height, weight, sport, age,
       ingestion_timestamp AS valid_from,
       lead(ingestion_timestamp) OVER w AS valid_to,
       lead(ingestion_timestamp) OVER w IS NULL AS is_current
FROM changes
WINDOW w AS (PARTITION BY athlete_id ORDER BY ingestion_timestamp)
