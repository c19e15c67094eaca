-- Latest valid profile update per athlete and the number of valid updates.
WITH r AS (
    SELECT *,
           row_number() OVER (PARTITION BY athlete_id
                              ORDER BY event_time DESC, kafka_timestamp DESC, "partition" DESC, "offset" DESC) AS rn,
           count(*) OVER (PARTITION BY athlete_id) AS update_count
    FROM valid_profile_updates
)
SELECT athlete_id, name, country, sport, status, event_time AS updated_at, update_count FROM r WHERE rn = 1
