-- Per topic log: records, malformed JSON, valid JSON that is not an object, and replayed
-- copies (records minus distinct key and value pairs).
WITH logs AS (
    SELECT 'medal_messages' AS topic_log, key, value FROM medal_messages
    UNION ALL SELECT 'profile_messages', key, value FROM profile_messages
    UNION ALL SELECT 'outcome_messages', key, value FROM outcome_messages
    UNION ALL SELECT 'ceremony_messages', key, value FROM ceremony_messages
    UNION ALL SELECT 'metric_messages', key, value FROM metric_messages
)
SELECT topic_log,
       count(*) AS records,
       count(*) FILTER (WHERE NOT coalesce(json_valid(value), false)) AS malformed,
       count(*) FILTER (WHERE coalesce(json_valid(value), false)
                        AND json_type(CASE WHEN json_valid(value) THEN value END) <> 'OBJECT') AS non_object,
       count(*) - count(DISTINCT (key, value)) AS replays
FROM logs
GROUP BY topic_log
