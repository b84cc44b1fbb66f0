-- The route with the fewest calendar weeks of exactly two flights.
WITH dated AS (
    SELECT origin, dest, try(make_date(year, month, dayofmonth)) AS date FROM flight_history
), qualifying_weeks AS (
    SELECT origin, dest
    FROM dated
    WHERE date IS NOT NULL
    GROUP BY origin, dest, yearweek(date)
    HAVING count(*) = 2
)
SELECT origin, dest, count(*) AS weeks
FROM qualifying_weeks
GROUP BY origin, dest
ORDER BY weeks, origin NULLS LAST, dest NULLS LAST
LIMIT 1
