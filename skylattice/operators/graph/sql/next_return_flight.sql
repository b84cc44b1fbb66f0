-- The first later day with a flight back.
WITH edges AS (
    SELECT origin AS src, dest AS dst, try(make_date(year, month, dayofmonth)) AS date
    FROM flight_network
    WHERE origin IS NOT NULL AND dest IS NOT NULL
), days AS (
    SELECT *, count(*) AS flights FROM edges WHERE src <> dst AND date IS NOT NULL GROUP BY ALL
)
SELECT days.*, min(back.date) AS return_date, (min(back.date) - days.date)::INT AS wait_days
FROM days
LEFT JOIN days AS back ON back.src = days.dst AND back.dst = days.src AND back.date > days.date
GROUP BY days.src, days.dst, days.date, days.flights
