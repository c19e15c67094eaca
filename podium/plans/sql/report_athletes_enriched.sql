-- Complete roster rows, upper-cased name and country, with BMI rounded half to even to
-- one decimal, computed in integer tenths.
WITH c AS (
    SELECT *, (weight * 100000)::HUGEINT AS s, (height * height)::HUGEINT AS n
    FROM athlete_roster
    WHERE athlete_id IS NOT NULL AND name IS NOT NULL AND country IS NOT NULL AND sport IS NOT NULL
      AND age IS NOT NULL AND gender IS NOT NULL AND height IS NOT NULL AND weight IS NOT NULL
      AND created_at IS NOT NULL
),
q AS (SELECT *, s // nullif(n, 0) AS whole, s - (s // nullif(n, 0)) * n AS rest FROM c)
SELECT athlete_id, upper(name) AS name, upper(country) AS country, sport, age, gender, height, weight, created_at,
       (CASE WHEN 2 * rest > n THEN whole + 1 WHEN 2 * rest = n THEN whole + whole % 2 ELSE whole END / 10.0)::DOUBLE
           AS bmi
FROM q
