-- Each event outcome with the profile status of its athlete in force at that moment.
SELECT o."partition", o."offset", o.event_id, o.athlete_id, o.medal, o.event_time, u.status, u.event_time AS status_time
FROM result_outcomes_unified o
LEFT JOIN valid_profile_updates u ON u.athlete_id = o.athlete_id AND u.event_time <= o.event_time
QUALIFY row_number() OVER (
    PARTITION BY o."partition", o."offset", o.event_id
    ORDER BY u.event_time DESC NULLS LAST, u.kafka_timestamp DESC, u."partition" DESC, u."offset" DESC) = 1
