-- Silver athletes named by no silver result.
SELECT athlete_id, name, country_noc, sport
FROM silver_athletes a
WHERE NOT EXISTS (SELECT 1 FROM silver_results r WHERE r.athlete_id = a.athlete_id)
