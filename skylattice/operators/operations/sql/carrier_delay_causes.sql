-- The minutes of each carrier's late arrivals by cause.
WITH late AS (
    SELECT uniquecarrier, arrdelay,
           [carrierdelay, weatherdelay, nasdelay, securitydelay, lateaircraftdelay] AS parts,
           list_count(parts) = 5 AND list_min(parts) >= 0 AND list_sum(parts) = arrdelay AS adds_up
    FROM flight_history
    WHERE arrdelay >= 15 AND cancelled IS DISTINCT FROM 1 AND diverted IS DISTINCT FROM 1
), causes AS (
    SELECT uniquecarrier,
           unnest(['carrier', 'weather', 'air_system', 'security', 'late_aircraft']) AS cause,
           unnest(parts) AS delay
    FROM late
    WHERE adds_up
    UNION ALL
    SELECT uniquecarrier, 'unexplained', arrdelay FROM late WHERE NOT adds_up
)
SELECT uniquecarrier, cause, count(*) AS flights, sum(delay)::BIGINT AS minutes,
       sum(delay) / sum(sum(delay)) OVER (PARTITION BY uniquecarrier) AS share
FROM causes
WHERE delay > 0
GROUP BY uniquecarrier, cause
