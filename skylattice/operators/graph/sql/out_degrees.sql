-- Departures per airport.
WITH edges AS (
    SELECT origin AS src, dest AS dst
    FROM flight_history
    WHERE origin IS NOT NULL AND dest IS NOT NULL
)
SELECT src AS id, count(*) AS out_degree
FROM edges
GROUP BY src
ORDER BY out_degree DESC, id
