-- The five most flown routes.
SELECT origin, dest, count(*) AS flights
FROM flight_history
GROUP BY origin, dest
ORDER BY flights DESC, origin NULLS LAST, dest NULLS LAST
LIMIT 5
