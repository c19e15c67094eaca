-- Silver results whose athlete id names no silver athlete.
SELECT result_id, athlete_id, sport, medal, "timestamp"
FROM silver_results r
WHERE athlete_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM silver_athletes a WHERE a.athlete_id = r.athlete_id)
