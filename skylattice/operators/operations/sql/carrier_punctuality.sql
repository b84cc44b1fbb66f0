-- Each carrier's monthly scorecard.
WITH flights AS (
    SELECT *,
           if(cancelled IS DISTINCT FROM 1 AND diverted IS DISTINCT FROM 1, arrdelay, NULL) AS delay
    FROM flight_history
)
SELECT uniquecarrier, year, month, count(*) AS flights,
       count(*) FILTER (cancelled = 1) AS cancellations,
       count(*) FILTER (diverted = 1) AS diversions,
       count(delay) AS completed,
       avg((delay < 15)::INT) AS on_time_share,
       avg(delay) AS mean_delay,
       list(delay ORDER BY delay NULLS LAST)[(9 * count(delay) + 9) // 10] AS p90_delay
FROM flights
GROUP BY uniquecarrier, year, month
