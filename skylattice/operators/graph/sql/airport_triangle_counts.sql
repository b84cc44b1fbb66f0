-- The round trips that start at each airport.
WITH edges AS (
    SELECT origin AS src, dest AS dst, try(make_date(year, month, dayofmonth)) AS date, distance
    FROM flight_network
    WHERE origin IS NOT NULL AND dest IS NOT NULL
), airports AS (
    SELECT src AS id FROM edges UNION SELECT dst FROM edges
), triangles AS (
    SELECT ab.src AS a, bc.src AS b, ca.src AS c,
           ab.date AS ab_date, bc.date AS bc_date, ca.date AS ca_date,
           ab.distance AS ab_distance, bc.distance AS bc_distance, ca.distance AS ca_distance,
           ab.distance::BIGINT + bc.distance + ca.distance AS total_distance
    FROM edges AS ab
    JOIN edges AS bc ON bc.src = ab.dst AND ab.date < bc.date
    JOIN edges AS ca ON ca.src = bc.dst AND ca.dst = ab.src AND bc.date < ca.date
    WHERE ab.src <> ab.dst AND bc.src <> bc.dst
)
SELECT id, count(a) AS triangles,
       min(total_distance) FILTER (ab_distance > 0 AND bc_distance > 0 AND ca_distance > 0)
           AS min_distance,
       min(ca_date - ab_date)::INT AS min_days
FROM airports LEFT JOIN triangles ON a = id
GROUP BY id
