-- The edges of more than 500 miles.
WITH edges AS (
    SELECT origin AS src, dest AS dst, try(make_date(year, month, dayofmonth)) AS date, distance
    FROM flight_history
    WHERE origin IS NOT NULL AND dest IS NOT NULL
)
SELECT src, dst, date, dayofyear(date)::INT AS day_of_year, distance
FROM edges
WHERE distance > 500
