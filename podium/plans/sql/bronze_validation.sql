-- Row counts, rows lacking an athlete id and distinct ids of both bronze tables.
SELECT 'athlete_bio' AS table_name, count(*) AS row_count,
       count(*) FILTER (WHERE athlete_id IS NULL) AS null_athlete_ids,
       count(DISTINCT athlete_id) AS distinct_athlete_ids
FROM athlete_bio
UNION ALL
SELECT 'athlete_event_results', count(*),
       count(*) FILTER (WHERE athlete_id IS NULL),
       count(DISTINCT athlete_id)
FROM athlete_event_results
