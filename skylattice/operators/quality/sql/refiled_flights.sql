-- Records, distinct flights, exact repeats and revisions per carrier and month.
SELECT uniquecarrier, year, month, count(*) AS records,
       count(DISTINCT (dayofmonth, flightnum, origin)) AS flights,
       records - count(DISTINCT record) AS exact_repeats,
       count(DISTINCT record) - flights AS revisions
FROM flight_history AS record
WHERE COLUMNS(['year', 'month', 'dayofmonth', 'uniquecarrier', 'flightnum', 'origin']) IS NOT NULL
GROUP BY uniquecarrier, year, month
