-- Silver athletes: trimmed text with '' and 'nan' as NULL, recoded sex, plausible
-- measurements, the newest row per athlete (total tie order), required columns present.
WITH cleaned AS (
    SELECT
        athlete_id,
        CASE WHEN trim(name, ' ') IN ('', 'nan') THEN NULL ELSE trim(name, ' ') END AS name,
        CASE WHEN trim(sex, ' ') IN ('', 'nan') THEN NULL ELSE trim(sex, ' ') END AS sex,
        CASE WHEN trim(country_noc, ' ') IN ('', 'nan') THEN NULL ELSE trim(country_noc, ' ') END AS country_noc,
        CASE WHEN height BETWEEN 100 AND 250 AND NOT isnan(height) THEN height END AS height,
        CASE WHEN weight BETWEEN 30 AND 200 AND NOT isnan(weight) THEN weight END AS weight,
        CASE WHEN trim(sport, ' ') IN ('', 'nan') THEN NULL ELSE trim(sport, ' ') END AS sport,
        CASE WHEN age BETWEEN 12 AND 50 THEN age END AS age,
        ingestion_timestamp,
        source_file
    FROM athlete_bio
),
recoded AS (
    SELECT * REPLACE (
        CASE sex WHEN 'M' THEN 'Male' WHEN 'male' THEN 'Male' WHEN 'F' THEN 'Female' WHEN 'female' THEN 'Female' ELSE sex END AS sex
    )
    FROM cleaned
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY athlete_id
        ORDER BY ingestion_timestamp DESC NULLS LAST,
                 name ASC NULLS LAST, sex ASC NULLS LAST, country_noc ASC NULLS LAST,
                 height ASC NULLS LAST, weight ASC NULLS LAST, sport ASC NULLS LAST,
                 age ASC NULLS LAST, source_file ASC NULLS LAST
    ) AS rn
    FROM recoded
)
SELECT
    athlete_id, name, sex, country_noc, height, weight, sport, age, ingestion_timestamp, source_file,
    CASE WHEN height IS NULL OR weight IS NULL THEN 0.7 ELSE 1.0 END::DOUBLE AS data_quality_score,
    TIMESTAMPTZ '{as_of}' AS processed_timestamp,
    'silver' AS data_layer
FROM ranked
WHERE rn = 1 AND athlete_id IS NOT NULL AND name IS NOT NULL AND sex IS NOT NULL
