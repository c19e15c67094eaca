-- Medal rows whose window ended by the watermark of their hourly micro-batch.
WITH rows AS (
    SELECT "partition", "offset", date_trunc('hour', kafka_timestamp) AS arrival_hour, event_time,
           to_timestamp(floor(epoch_us(event_time) / 300000000) * 300 + 300) AS window_end
    FROM medal_messages_enriched
    WHERE event_time IS NOT NULL
),
hours AS (SELECT DISTINCT date_trunc('hour', kafka_timestamp) AS arrival_hour FROM medal_messages),
latest AS (SELECT arrival_hour, max(event_time) AS latest FROM hours LEFT JOIN rows USING (arrival_hour) GROUP BY arrival_hour),
batches AS (
    SELECT arrival_hour,
           max(latest) OVER (ORDER BY arrival_hour ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING) - INTERVAL 10 MINUTE AS watermark
    FROM latest
)
SELECT "partition", "offset", arrival_hour, event_time, window_end, watermark
FROM rows JOIN batches USING (arrival_hour)
WHERE window_end <= watermark
