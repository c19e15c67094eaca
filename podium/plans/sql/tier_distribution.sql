-- Athletes per performance tier of the athlete mart.
SELECT performance_category, count(*) AS athlete_count
FROM athlete_performance_summary
GROUP BY performance_category
