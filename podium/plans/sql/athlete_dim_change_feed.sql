-- Each load's cleaned athletes that are new or differ from the version before, which at first is the operational table's row.
WITH cleaned AS (
    SELECT
        ingestion_timestamp AS load_time, athlete_id, age, source_file,
        nullif(nullif(trim(name, ' '), ''), 'nan') AS name,
        nullif(nullif(trim(sex, ' '), ''), 'nan') AS raw_sex,
        CASE WHEN raw_sex IN ('M', 'male') THEN 'Male' WHEN raw_sex IN ('F', 'female') THEN 'Female' ELSE raw_sex END AS sex,
        nullif(nullif(trim(country_noc, ' '), ''), 'nan') AS country_noc,
        nullif(nullif(trim(sport, ' '), ''), 'nan') AS sport,
        CASE WHEN height BETWEEN 100 AND 250 AND NOT isnan(height) THEN height END AS height,
        CASE WHEN weight BETWEEN 30 AND 200 AND NOT isnan(weight) THEN weight END AS weight,
        CASE WHEN age BETWEEN 12 AND 50 THEN age END AS clean_age
    FROM athlete_bio
),
picked AS (
    SELECT *, row_number() OVER (
        PARTITION BY load_time, athlete_id
        ORDER BY name NULLS LAST, sex NULLS LAST, country_noc NULLS LAST, height NULLS LAST, weight NULLS LAST, sport NULLS LAST, clean_age NULLS LAST, source_file NULLS LAST
    ) AS pick
    FROM cleaned
),
versions AS (
    SELECT load_time, athlete_id, name, sex, country_noc, height, weight, sport FROM picked
    WHERE pick = 1 AND athlete_id IS NOT NULL AND name IS NOT NULL AND sex IS NOT NULL
    UNION ALL
    SELECT NULL, athlete_id, name, sex, country_noc, height, weight, NULL FROM athlete_dim
),
compared AS (
    SELECT *, row_number() OVER w AS number,
           lag(name) OVER w AS name_before, lag(sex) OVER w AS sex_before, lag(country_noc) OVER w AS country_before,
           lag(height) OVER w AS height_before, lag(weight) OVER w AS weight_before
    FROM versions WINDOW w AS (PARTITION BY athlete_id ORDER BY load_time NULLS FIRST)
)
SELECT load_time, athlete_id, CASE WHEN number = 1 THEN 'registered' ELSE 'updated_profile' END AS status, name, sex, country_noc, height, weight, sport
FROM compared
WHERE load_time IS NOT NULL AND (
    number = 1 OR name IS DISTINCT FROM name_before OR sex IS DISTINCT FROM sex_before OR country_noc IS DISTINCT FROM country_before
    OR height IS DISTINCT FROM height_before OR weight IS DISTINCT FROM weight_before
)
