-- Profile messages that are JSON objects with an athlete id and a readable time.
WITH a AS (
    SELECT *, CASE WHEN json_valid(value) THEN value END AS j FROM profile_messages
),
d AS (
    SELECT "partition", "offset", kafka_timestamp,
           coalesce(json_type(j) = 'OBJECT', false) AS ok,
           CASE WHEN json_type(j, '$.athlete_id') = 'VARCHAR' THEN json_extract_string(j, '$.athlete_id') END AS athlete_id,
           CASE WHEN json_type(j, '$.name') = 'VARCHAR' THEN json_extract_string(j, '$.name') END AS name,
           CASE WHEN json_type(j, '$.country') = 'VARCHAR' THEN json_extract_string(j, '$.country') END AS country,
           CASE WHEN json_type(j, '$.sport') = 'VARCHAR' THEN json_extract_string(j, '$.sport') END AS sport,
           CASE WHEN json_type(j, '$.status') = 'VARCHAR' THEN json_extract_string(j, '$.status') END AS status,
           CASE WHEN json_type(j, '$.timestamp') = 'VARCHAR'
                     AND regexp_matches(json_extract_string(j, '$.timestamp'), '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z?$')
                THEN try_cast(regexp_replace(json_extract_string(j, '$.timestamp'), 'Z$', '') || 'Z' AS TIMESTAMPTZ) END AS event_time
    FROM a
)
SELECT "partition", "offset", kafka_timestamp, athlete_id, name, country, sport, status, event_time
FROM d
WHERE ok AND athlete_id IS NOT NULL AND event_time IS NOT NULL
