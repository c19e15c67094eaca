-- The athlete landing columns as they read back from CSV; an empty text reads as NULL.
SELECT athlete_id, nullif(name, '') AS name, nullif(sex, '') AS sex, nullif(country_noc, '') AS country_noc,
       height, weight, nullif(sport, '') AS sport, age
FROM athlete_bio
