-- Arrivals per airport.
WITH edges AS (
    SELECT origin AS src, dest AS dst
    FROM flight_history
    WHERE origin IS NOT NULL AND dest IS NOT NULL
)
SELECT dst AS id, count(*) AS in_degree
FROM edges
GROUP BY dst
ORDER BY in_degree DESC, id
