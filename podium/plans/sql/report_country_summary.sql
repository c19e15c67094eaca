-- Per result country: athletes, events, mean result (2 dp, half even on the exact mean)
-- and medals. The mean is rounded in integer hundredths so no binary fraction intrudes.
WITH g AS (
    SELECT country,
           count(DISTINCT athlete_id) AS total_athletes,
           count(event_id) AS total_events,
           sum((result * 100)::HUGEINT) AS s,
           count(result) AS n,
           count(medal) AS total_medals
    FROM athlete_events
    GROUP BY country
),
q AS (SELECT *, s // nullif(n, 0) AS whole, s - (s // nullif(n, 0)) * n AS rest FROM g)
SELECT country, total_athletes, total_events,
       (CASE WHEN 2 * rest > n THEN whole + 1 WHEN 2 * rest = n THEN whole + whole % 2 ELSE whole END / 100.0)::DOUBLE
           AS avg_performance,
       total_medals
FROM q
