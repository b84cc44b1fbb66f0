-- The first of all days on which a journey from the busiest hub ends at each airport.
WITH RECURSIVE edges AS (
    SELECT origin AS src, dest AS dst, try(make_date(year, month, dayofmonth)) AS date
    FROM flight_network
    WHERE origin IS NOT NULL AND dest IS NOT NULL
), hubs AS (
    SELECT src AS hub FROM edges GROUP BY src ORDER BY count(*) DESC, src LIMIT 1
), arrivals(id, arrived) AS (
    SELECT dst, date FROM edges JOIN hubs ON src = hub WHERE date IS NOT NULL
    UNION
    SELECT dst, date FROM arrivals JOIN edges ON src = id AND date > arrived
)
SELECT id, min(arrived) AS arrival_date
FROM arrivals
WHERE id NOT IN (FROM hubs)
GROUP BY id
