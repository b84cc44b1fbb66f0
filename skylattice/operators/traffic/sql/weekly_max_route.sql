-- The last route with a week number of exactly three flights.
WITH dated AS (
    SELECT origin, dest, try(make_date(year, month, dayofmonth)) AS date FROM flight_history
), qualifying_weeks AS (
    SELECT origin, dest
    FROM dated
    WHERE date IS NOT NULL
    GROUP BY origin, dest, week(date)
    HAVING count(*) = 3
)
SELECT origin, dest, count(*) AS weeks
FROM qualifying_weeks
GROUP BY origin, dest
ORDER BY origin DESC NULLS LAST, dest DESC NULLS LAST
LIMIT 1
