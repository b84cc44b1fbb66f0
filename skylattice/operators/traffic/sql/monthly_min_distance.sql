-- Each month's airport with the fewest miles in and out.
WITH movements AS (
    SELECT year, month, unnest([origin, dest]) AS airport, distance FROM flight_history
)
SELECT month, airport, sum(coalesce(distance, 0))::BIGINT AS total_distance
FROM movements
GROUP BY month, airport
QUALIFY row_number() OVER (PARTITION BY month ORDER BY total_distance, airport NULLS LAST) = 1
ORDER BY month NULLS LAST
