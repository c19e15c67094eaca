-- The stored athlete table after merging silver athletes by id.
SELECT athlete_id, name, sex, country_noc, height, weight
FROM athlete_dim d
WHERE NOT EXISTS (SELECT 1 FROM silver_athletes s WHERE s.athlete_id = d.athlete_id)
UNION ALL
SELECT athlete_id, name, sex, country_noc, height, weight FROM silver_athletes
