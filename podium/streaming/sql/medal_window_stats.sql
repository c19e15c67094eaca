-- Five-minute windows of enriched result messages with an event time, by sport, medal,
-- sex and country (all columns of the streaming output except its batch time).
SELECT
    to_timestamp(floor(epoch_us(event_time) / 300000000) * 300) AS window_start,
    to_timestamp(floor(epoch_us(event_time) / 300000000) * 300 + 300) AS window_end,
    sport, medal, sex, country_noc,
    avg(height) AS avg_height,
    avg(weight) AS avg_weight,
    count(*) AS athlete_count
FROM medal_messages_enriched
WHERE event_time IS NOT NULL
GROUP BY ALL
