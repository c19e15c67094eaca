-- Marks that beat every earlier mark of their event, in order, with the mark they replaced.
WITH marks AS (
    SELECT *,
           CASE outcome_kind WHEN 'time' THEN 1 ELSE -1 END * CASE
               WHEN outcome_text LIKE '%:%'
                   THEN CAST(split_part(outcome_text, ':', 1) AS DECIMAL(18,9)) * 60 + CAST(split_part(outcome_text, ':', 2) AS DECIMAL(18,9))
               ELSE CAST(outcome_text AS DECIMAL(18,9)) END AS cost
    FROM result_outcomes_unified
    WHERE outcome_kind IN ('time', 'score') AND event IS NOT NULL AND event_time IS NOT NULL AND outcome_value IS NOT NULL
),
best AS (
    SELECT * FROM marks
    QUALIFY row_number() OVER (PARTITION BY event, outcome_kind, event_time ORDER BY cost, "partition", "offset") = 1
),
records AS (
    SELECT * FROM best
    QUALIFY coalesce(cost < min(cost) OVER (
        PARTITION BY event, outcome_kind ORDER BY event_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
)
SELECT event, outcome_kind,
       CAST(row_number() OVER w AS INTEGER) AS record_number,
       outcome_value AS mark,
       lag(outcome_value) OVER w AS previous_mark,
       event_id, athlete_id, event_time
FROM records
WINDOW w AS (PARTITION BY event, outcome_kind ORDER BY event_time)
