-- Each month's origin with the highest share.
WITH counts AS (
    SELECT month, origin AS airport, count(*) AS flights,
           sum(count(*)) OVER (PARTITION BY month) AS total
    FROM flight_history
    GROUP BY month, origin
)
SELECT month, airport, flights / total AS score
FROM counts
QUALIFY row_number() OVER (PARTITION BY month ORDER BY score DESC, airport NULLS LAST) = 1
ORDER BY month NULLS LAST
