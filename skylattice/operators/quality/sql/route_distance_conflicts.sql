-- Airport pairs whose flights do not all have the same positive distance.
WITH flights AS (
    SELECT least(origin, dest) AS airport_a, greatest(origin, dest) AS airport_b, distance
    FROM flight_history
    WHERE origin <> dest
), usual AS (
    SELECT airport_a, airport_b, distance AS usual_distance
    FROM flights
    WHERE distance > 0
    GROUP BY airport_a, airport_b, distance
    QUALIFY row_number()
        OVER (PARTITION BY airport_a, airport_b ORDER BY count(*) DESC, distance) = 1
)
SELECT airport_a, airport_b, count(*) AS flights, usual_distance,
       count(*) FILTER (distance > 0 AND distance <> usual_distance) AS other_distances,
       count(*) FILTER (distance IS NULL OR distance <= 0) AS invalid_distances
FROM flights LEFT JOIN usual USING (airport_a, airport_b)
GROUP BY airport_a, airport_b, usual_distance
HAVING other_distances + invalid_distances > 0
