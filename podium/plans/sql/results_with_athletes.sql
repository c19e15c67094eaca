-- Silver results joined to silver athletes; the result's sport stays `sport`.
SELECT
    r.result_id, r.athlete_id, r.sport, r.medal, r."timestamp", r.event_year, r.season, r.is_medalist,
    a.name, a.sex, a.country_noc, a.height, a.weight, a.age, a.sport AS athlete_sport, a.data_quality_score
FROM silver_results r
JOIN silver_athletes a ON r.athlete_id = a.athlete_id
