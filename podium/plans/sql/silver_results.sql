-- Silver results: trimmed text, recoded medals, required columns present, ISO text read
-- as UTC (NULL text becomes as_of), plausible event years and a medal flag. No dedup.
WITH cleaned AS (
    SELECT
        result_id,
        athlete_id,
        CASE WHEN trim(sport, ' ') IN ('', 'nan') THEN NULL ELSE trim(sport, ' ') END AS sport,
        CASE WHEN trim(medal, ' ') IN ('', 'nan') THEN NULL ELSE trim(medal, ' ') END AS medal,
        "timestamp" AS raw_time,
        event_year,
        CASE WHEN trim(season, ' ') IN ('', 'nan') THEN NULL ELSE trim(season, ' ') END AS season,
        ingestion_timestamp,
        source_file
    FROM athlete_event_results
),
recoded AS (
    SELECT * REPLACE (
        CASE medal
            WHEN 'gold' THEN 'Gold' WHEN 'Gold Medal' THEN 'Gold'
            WHEN 'silver' THEN 'Silver' WHEN 'Silver Medal' THEN 'Silver'
            WHEN 'bronze' THEN 'Bronze' WHEN 'Bronze Medal' THEN 'Bronze'
            ELSE medal
        END AS medal
    )
    FROM cleaned
    WHERE athlete_id IS NOT NULL AND sport IS NOT NULL
)
SELECT
    result_id,
    athlete_id,
    sport,
    medal,
    CASE
        WHEN raw_time IS NULL THEN TIMESTAMPTZ '{as_of}'
        WHEN regexp_matches(raw_time, '^\d{4}-\d{2}-\d{2}$') THEN try_cast(raw_time || 'T00:00:00Z' AS TIMESTAMPTZ)
        WHEN regexp_matches(raw_time, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z?$')
            THEN try_cast(regexp_replace(raw_time, 'Z$', '') || 'Z' AS TIMESTAMPTZ)
    END AS "timestamp",
    CASE WHEN event_year BETWEEN 1896 AND 2030 THEN event_year END::INTEGER AS event_year,
    season,
    ingestion_timestamp,
    source_file,
    coalesce(medal IN ('Gold', 'Silver', 'Bronze'), false) AS is_medalist,
    TIMESTAMPTZ '{as_of}' AS processed_timestamp,
    'silver' AS data_layer
FROM recoded
