-- One row per split time; messages without splits keep one row with NULL split fields.
WITH a AS (
    SELECT *, CASE WHEN json_valid(value) THEN value END AS j FROM metric_messages
),
d AS (
    SELECT "partition", "offset",
           CASE WHEN json_type(j, '$.metric_id') = 'VARCHAR' THEN json_extract_string(j, '$.metric_id') END AS metric_id,
           CASE WHEN json_type(j, '$.athlete_id') = 'VARCHAR' THEN json_extract_string(j, '$.athlete_id') END AS athlete_id,
           CASE WHEN json_type(j, '$.event') = 'VARCHAR' THEN json_extract_string(j, '$.event') END AS event,
           CASE WHEN json_type(j, '$.split_times') = 'ARRAY' THEN try_cast(json_extract(j, '$.split_times') AS DOUBLE[]) END AS splits,
           CASE WHEN json_type(j, '$.stroke_rate') IN ('UBIGINT', 'BIGINT')
                THEN try_cast(json_extract_string(j, '$.stroke_rate') AS INTEGER) END AS stroke_rate,
           CASE WHEN json_type(j, '$.top_speed') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                THEN CAST(json_extract_string(j, '$.top_speed') AS DOUBLE) END AS top_speed,
           CASE WHEN json_type(j, '$.execution_score') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                THEN CAST(json_extract_string(j, '$.execution_score') AS DOUBLE) END AS execution_score,
           CASE WHEN json_type(j, '$.difficulty_score') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                THEN CAST(json_extract_string(j, '$.difficulty_score') AS DOUBLE) END AS difficulty_score,
           CASE WHEN json_type(j, '$.timestamp') = 'VARCHAR'
                     AND regexp_matches(json_extract_string(j, '$.timestamp'), '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z?$')
                THEN try_cast(regexp_replace(json_extract_string(j, '$.timestamp'), 'Z$', '') || 'Z' AS TIMESTAMPTZ) END AS event_time
    FROM a
    WHERE coalesce(json_type(j) = 'OBJECT', false)
),
v AS (SELECT * FROM d WHERE metric_id IS NOT NULL),
with_splits AS (
    SELECT *, unnest(generate_series(1, len(splits))) AS i FROM v WHERE len(splits) > 0
)
SELECT "partition", "offset", metric_id, athlete_id, event, i::INTEGER AS split_number, splits[i] AS split_time,
       stroke_rate, top_speed, execution_score, difficulty_score, event_time
FROM with_splits
UNION ALL
SELECT "partition", "offset", metric_id, athlete_id, event, NULL::INTEGER, NULL::DOUBLE,
       stroke_rate, top_speed, execution_score, difficulty_score, event_time
FROM v
WHERE splits IS NULL OR len(splits) = 0
