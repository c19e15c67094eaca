-- Per roster sport over results of roster athletes; the mean is rounded half to even in
-- integer hundredths.
WITH g AS (
    SELECT r.sport,
           count(DISTINCT e.athlete_id) AS total_athletes,
           sum((e.result * 100)::HUGEINT) AS s,
           count(e.result) AS n,
           min(e.result) AS best_result,
           max(e.result) AS worst_result,
           count(e.medal) AS total_medals
    FROM athlete_events e
    JOIN athlete_roster r ON e.athlete_id = r.athlete_id
    GROUP BY r.sport
),
q AS (SELECT *, s // nullif(n, 0) AS whole, s - (s // nullif(n, 0)) * n AS rest FROM g)
SELECT sport, total_athletes,
       (CASE WHEN 2 * rest > n THEN whole + 1 WHEN 2 * rest = n THEN whole + whole % 2 ELSE whole END / 100.0)::DOUBLE
           AS avg_result,
       best_result, worst_result, total_medals
FROM q
