-- Five-minute medal statistics taken directly from the stored results.
WITH results AS (
    SELECT athlete_id, sport, medal,
           coalesce(CASE
               WHEN regexp_matches("timestamp", '^\d{4}-\d{2}-\d{2}$') THEN try_cast("timestamp" || 'T00:00:00Z' AS TIMESTAMPTZ)
               WHEN regexp_matches("timestamp", '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z?$')
                   THEN try_cast(regexp_replace("timestamp", 'Z$', '') || 'Z' AS TIMESTAMPTZ)
           END, TIMESTAMPTZ '2026-07-10 08:00:00+00') AS event_time
    FROM athlete_event_results
    WHERE medal IS NOT NULL AND medal <> 'nan'
)
SELECT to_timestamp(floor(epoch_us(event_time) / 300000000) * 300) AS window_start,
       to_timestamp(floor(epoch_us(event_time) / 300000000) * 300 + 300) AS window_end,
       r.sport, medal, sex, country_noc, avg(height) AS avg_height, avg(weight) AS avg_weight, count(*) AS athlete_count
FROM results r JOIN athlete_dim a USING (athlete_id)
GROUP BY ALL
