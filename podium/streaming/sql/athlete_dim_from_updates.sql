-- The stored athlete table with name and country taken from each athlete's latest update.
SELECT d.athlete_id, coalesce(s.name, d.name) AS name, d.sex, coalesce(s.country, d.country_noc) AS country_noc,
       d.height, d.weight
FROM athlete_dim d
LEFT JOIN athlete_latest_status s ON s.athlete_id = 'ATH' || CAST(d.athlete_id AS VARCHAR)
