-- Each airport's part in a month's departures and arrivals.
WITH ends AS (
    SELECT 'origin' AS role, year, month, origin AS airport FROM flight_history
    UNION ALL
    SELECT 'dest', year, month, dest FROM flight_history
), counts AS (
    SELECT role, month, airport, count(*) AS flights,
           sum(count(*)) OVER (PARTITION BY role, month) AS total
    FROM ends
    GROUP BY role, month, airport
)
SELECT role, month, airport, flights, flights / total AS share,
       (total // flights)::DOUBLE AS inverse_share
FROM counts
