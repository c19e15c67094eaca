-- Athletes loaded more than once: profile fields that differ between the earliest and
-- the latest load, compared on raw values with NULL equal to NULL.
WITH keyed AS (
    SELECT * FROM athlete_bio WHERE athlete_id IS NOT NULL
),
ranked AS (
    SELECT *,
        row_number() OVER (
            PARTITION BY athlete_id
            ORDER BY ingestion_timestamp ASC, name ASC NULLS LAST, sex ASC NULLS LAST, country_noc ASC NULLS LAST,
                     height ASC NULLS LAST, weight ASC NULLS LAST, sport ASC NULLS LAST, age ASC NULLS LAST,
                     source_file ASC NULLS LAST
        ) AS first_rank,
        row_number() OVER (
            PARTITION BY athlete_id
            ORDER BY ingestion_timestamp DESC, name ASC NULLS LAST, sex ASC NULLS LAST, country_noc ASC NULLS LAST,
                     height ASC NULLS LAST, weight ASC NULLS LAST, sport ASC NULLS LAST, age ASC NULLS LAST,
                     source_file ASC NULLS LAST
        ) AS last_rank,
        count(DISTINCT ingestion_timestamp) OVER (PARTITION BY athlete_id) AS loads
    FROM keyed
),
f AS (SELECT * FROM ranked WHERE first_rank = 1 AND loads >= 2),
l AS (SELECT * FROM ranked WHERE last_rank = 1 AND loads >= 2),
c AS (
    SELECT f.athlete_id, f.loads, f.ingestion_timestamp AS first_loaded, l.ingestion_timestamp AS last_loaded,
        list_filter([
            CASE WHEN f.name IS DISTINCT FROM l.name THEN 'name' END,
            CASE WHEN f.sex IS DISTINCT FROM l.sex THEN 'sex' END,
            CASE WHEN f.country_noc IS DISTINCT FROM l.country_noc THEN 'country_noc' END,
            CASE WHEN f.height IS DISTINCT FROM l.height THEN 'height' END,
            CASE WHEN f.weight IS DISTINCT FROM l.weight THEN 'weight' END,
            CASE WHEN f.sport IS DISTINCT FROM l.sport THEN 'sport' END,
            CASE WHEN f.age IS DISTINCT FROM l.age THEN 'age' END
        ], lambda x: x IS NOT NULL) AS changed_fields
    FROM f JOIN l ON f.athlete_id = l.athlete_id
)
SELECT athlete_id, loads, first_loaded, last_loaded, changed_fields, len(changed_fields)::INTEGER AS changed_count FROM c
