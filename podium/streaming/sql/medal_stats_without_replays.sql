-- Five-minute windows of enriched result messages, each medal counted once however often it was sent.
WITH medals AS (
    SELECT DISTINCT athlete_id, sport, medal, event_time, sex, country_noc, height, weight
    FROM medal_messages_enriched
    WHERE event_time IS NOT NULL
)
SELECT
    to_timestamp(floor(epoch_us(event_time) / 300000000) * 300) AS window_start,
    to_timestamp(floor(epoch_us(event_time) / 300000000) * 300 + 300) AS window_end,
    sport, medal, sex, country_noc,
    avg(height) AS avg_height,
    avg(weight) AS avg_weight,
    count(*) AS athlete_count
FROM medals
GROUP BY ALL
