-- Best marks and their ranks per athlete and event, beside what performance metrics measured.
WITH outcomes AS (
    SELECT *, CASE WHEN outcome_text LIKE '%:%'
                  THEN CAST(split_part(outcome_text, ':', 1) AS DECIMAL(18,9)) * 60 + CAST(split_part(outcome_text, ':', 2) AS DECIMAL(18,9))
                  ELSE try_cast(outcome_text AS DECIMAL(18,9)) END AS exact
    FROM (SELECT * FROM result_outcomes_unified QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY "partition", "offset") = 1)
    WHERE athlete_id IS NOT NULL AND event IS NOT NULL
),
marks AS (
    SELECT athlete_id, event, count(*) AS outcomes,
           min(exact) FILTER (outcome_kind = 'time' AND outcome_value IS NOT NULL) AS best_time,
           max(exact) FILTER (outcome_kind = 'score' AND outcome_value IS NOT NULL) AS best_score
    FROM outcomes GROUP BY athlete_id, event
),
ranked AS (
    SELECT *, CASE WHEN best_time IS NOT NULL THEN rank() OVER (PARTITION BY event ORDER BY best_time NULLS LAST) END AS time_rank,
           CASE WHEN best_score IS NOT NULL THEN rank() OVER (PARTITION BY event ORDER BY best_score DESC NULLS LAST) END AS score_rank
    FROM marks
),
splits AS (
    SELECT *, split_time - CASE WHEN split_number = 1 THEN 0 ELSE lag(split_time) OVER (PARTITION BY "partition", "offset" ORDER BY split_number) END AS lap
    FROM metric_split_rows
),
messages AS (
    SELECT metric_id, athlete_id, event, "partition", "offset", min(lap) AS lap, any_value(stroke_rate) AS stroke_rate, any_value(top_speed) AS top_speed,
           any_value(execution_score) AS execution_score, any_value(difficulty_score) AS difficulty_score
    FROM splits GROUP BY ALL
),
measured AS (
    SELECT athlete_id, event, count(*) AS measurements, min(lap) AS fastest_lap, max(top_speed) AS top_speed, avg(stroke_rate) AS avg_stroke_rate,
           avg(execution_score) AS avg_execution_score, avg(difficulty_score) AS avg_difficulty_score
    FROM (SELECT * FROM messages QUALIFY row_number() OVER (PARTITION BY metric_id ORDER BY "partition", "offset") = 1)
    WHERE athlete_id IS NOT NULL AND event IS NOT NULL
    GROUP BY athlete_id, event
)
SELECT athlete_id, event, coalesce(outcomes, 0) AS outcomes, CAST(best_time AS DOUBLE) AS best_time, CAST(time_rank AS INTEGER) AS time_rank,
       CAST(best_score AS DOUBLE) AS best_score, CAST(score_rank AS INTEGER) AS score_rank, coalesce(measurements, 0) AS measurements,
       fastest_lap, top_speed, avg_stroke_rate, avg_execution_score, avg_difficulty_score
FROM ranked FULL JOIN measured USING (athlete_id, event)
