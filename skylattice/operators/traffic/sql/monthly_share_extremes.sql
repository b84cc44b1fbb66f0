-- The busiest and quietest airport per calendar month and role.
WITH ends AS (
    SELECT 'origin' AS role, year, month, origin AS airport FROM flight_history
    UNION ALL
    SELECT 'dest', year, month, dest FROM flight_history
), counts AS (
    SELECT year, month, role, airport, count(*) AS flights,
           count(*) / sum(count(*)) OVER (PARTITION BY year, month, role) AS share
    FROM ends
    GROUP BY year, month, role, airport
), contests AS (
    SELECT *, unnest(['max', 'min']) AS extreme FROM counts
)
SELECT year, month, role, extreme, airport, flights, share
FROM contests
QUALIFY row_number() OVER (
    PARTITION BY year, month, role, extreme
    ORDER BY if(extreme = 'max', -flights, flights), airport NULLS LAST
) = 1
