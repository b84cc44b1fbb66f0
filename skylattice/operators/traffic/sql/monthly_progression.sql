-- Each airport's movements per month, as a list.
WITH movements AS (
    SELECT year, month, unnest([origin, dest]) AS airport, distance FROM flight_history
), counts AS (
    SELECT airport, month, count(*) AS flights FROM movements GROUP BY airport, month
)
SELECT airport, list({'month': month, 'flights': flights} ORDER BY month NULLS LAST) AS progression
FROM counts
GROUP BY airport
