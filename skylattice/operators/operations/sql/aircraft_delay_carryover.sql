-- Late arrivals and what they do to the aircraft's next departure.
WITH legs AS (
    SELECT DISTINCT uniquecarrier, tailnum, try(make_date(year, month, dayofmonth)) AS date,
           crsdeptime, origin, dest, depdelay, arrdelay
    FROM flight_history
), pairs AS (
    SELECT *, lead(origin) OVER aircraft_day AS next_origin,
           lead(depdelay) OVER aircraft_day AS next_delay
    FROM legs
    WHERE COLUMNS(*) IS NOT NULL AND tailnum <> 'UNKNOWN'
    WINDOW aircraft_day AS (
        PARTITION BY uniquecarrier, tailnum, date
        ORDER BY crsdeptime, origin, dest, depdelay, arrdelay
    )
)
SELECT uniquecarrier, dest AS airport, count(*) AS turns,
       count(*) FILTER (arrdelay >= 15) AS late_inbound,
       count(*) FILTER (arrdelay >= 15 AND next_delay >= 15) AS carried_over,
       sum(if(arrdelay >= 15, arrdelay::BIGINT - next_delay, 0))::BIGINT AS minutes_recovered
FROM pairs
WHERE dest = next_origin
GROUP BY uniquecarrier, dest
