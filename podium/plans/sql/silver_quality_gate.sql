-- Measurements of both silver tables and whether each has a complete row.
WITH m AS (
    SELECT 'athlete_bio' AS table_name, count(*) AS total_rows,
           count(*) FILTER (WHERE athlete_id IS NOT NULL AND name IS NOT NULL AND sex IS NOT NULL) AS complete_rows,
           avg(data_quality_score) AS avg_quality_score
    FROM silver_athletes
    UNION ALL
    SELECT 'athlete_event_results', count(*),
           count(*) FILTER (WHERE athlete_id IS NOT NULL AND sport IS NOT NULL),
           NULL::DOUBLE
    FROM silver_results
)
SELECT *, min(complete_rows) OVER () > 0 AS passed FROM m
