-- Each month's dest with the highest inverse share.
WITH counts AS (
    SELECT month, dest AS airport, count(*) AS flights,
           sum(count(*)) OVER (PARTITION BY month) AS total
    FROM flight_history
    GROUP BY month, dest
)
SELECT month, airport, (total // flights)::DOUBLE AS score
FROM counts
QUALIFY row_number() OVER (PARTITION BY month ORDER BY score DESC, airport NULLS LAST) = 1
ORDER BY month NULLS LAST
