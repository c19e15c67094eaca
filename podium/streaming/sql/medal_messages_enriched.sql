-- Medal-carrying records of known athletes, enriched with the stored athlete row.
SELECT d."partition", d."offset", d.athlete_id, d.sport, d.medal, d.event_time, d.kafka_timestamp,
       a.name, a.sex, a.country_noc, a.height, a.weight
FROM medal_message_decode d
JOIN athlete_dim a ON d.athlete_id = a.athlete_id
WHERE d.medal IS NOT NULL AND d.medal <> 'nan'
