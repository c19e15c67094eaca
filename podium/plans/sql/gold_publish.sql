-- Rows written per gold mart.
SELECT 'athlete_performance_summary' AS table_name, count(*) AS row_count FROM athlete_performance_summary
UNION ALL SELECT 'country_analytics', count(*) FROM country_analytics
UNION ALL SELECT 'sport_analytics', count(*) FROM sport_analytics
UNION ALL SELECT 'medal_trends', count(*) FROM medal_trends
UNION ALL SELECT 'physical_attributes_analysis', count(*) FROM physical_attributes_analysis
UNION ALL SELECT 'overall_summary', count(*) FROM overall_summary
