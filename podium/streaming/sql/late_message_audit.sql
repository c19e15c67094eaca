-- Rows arriving more than ten minutes behind the latest event time seen before them.
WITH e AS (
    SELECT "partition", "offset", kafka_timestamp, event_time FROM medal_messages_enriched WHERE event_time IS NOT NULL
),
s AS (
    SELECT *, max(event_time) OVER (
        ORDER BY kafka_timestamp, "partition", "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS max_seen_time
    FROM e
)
SELECT "partition", "offset", event_time, max_seen_time,
       (epoch_us(max_seen_time) - epoch_us(event_time)) / 1000000.0 AS lateness_seconds
FROM s
WHERE epoch_us(max_seen_time) - epoch_us(event_time) > 600000000
