-- One row per podium place present in a ceremony message.
WITH a AS (
    SELECT *, CASE WHEN json_valid(value) THEN value END AS j FROM ceremony_messages
),
d AS (
    SELECT "partition", "offset", j,
           CASE WHEN json_type(j, '$.ceremony_id') = 'VARCHAR' THEN json_extract_string(j, '$.ceremony_id') END AS ceremony_id,
           CASE WHEN json_type(j, '$.event') = 'VARCHAR' THEN json_extract_string(j, '$.event') END AS event,
           CASE WHEN json_type(j, '$.timestamp') = 'VARCHAR'
                     AND regexp_matches(json_extract_string(j, '$.timestamp'), '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z?$')
                THEN try_cast(regexp_replace(json_extract_string(j, '$.timestamp'), 'Z$', '') || 'Z' AS TIMESTAMPTZ) END AS event_time
    FROM a
    WHERE coalesce(json_type(j) = 'OBJECT', false)
),
p AS (
    SELECT d.*, place, place_rank, json_extract(j, '$.' || place) AS o
    FROM d, (VALUES ('gold', 1), ('silver', 2), ('bronze', 3)) AS v(place, place_rank)
    WHERE ceremony_id IS NOT NULL AND json_type(j, '$.' || place) = 'OBJECT'
)
SELECT "partition", "offset", ceremony_id, event, place, place_rank,
       CASE WHEN json_type(o, '$.athlete') = 'VARCHAR' THEN json_extract_string(o, '$.athlete') END AS athlete,
       CASE WHEN json_type(o, '$.country') = 'VARCHAR' THEN json_extract_string(o, '$.country') END AS country,
       CASE WHEN coalesce(json_type(o, '$.time') <> 'NULL', false) THEN 'time'
            WHEN coalesce(json_type(o, '$.score') <> 'NULL', false) THEN 'score' END AS mark_kind,
       CASE WHEN coalesce(json_type(o, '$.time') <> 'NULL', false) THEN json_extract_string(o, '$.time')
            WHEN coalesce(json_type(o, '$.score') <> 'NULL', false) THEN json_extract_string(o, '$.score') END AS mark,
       event_time
FROM p
