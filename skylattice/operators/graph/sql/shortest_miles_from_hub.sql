-- Shortest paths from the busiest hub, by miles, legs and previous airport.
WITH RECURSIVE edges AS (
    SELECT origin AS src, dest AS dst, distance
    FROM flight_network
    WHERE origin IS NOT NULL AND dest IS NOT NULL
), hubs AS (
    SELECT src AS hub FROM edges GROUP BY src ORDER BY count(*) DESC, src LIMIT 1
), best(id, way) USING KEY (id) AS (
    SELECT hub, {'miles': 0::BIGINT, 'legs': 0, 'previous': NULL::VARCHAR} FROM hubs
    UNION ALL
    SELECT offer.id, offer.way
    FROM (
        SELECT dst AS id,
               min({'miles': way.miles + distance, 'legs': way.legs + 1, 'previous': src}) AS way
        FROM best JOIN edges ON src = best.id AND distance > 0
        GROUP BY dst
    ) AS offer
    LEFT JOIN recurring.best AS known USING (id)
    WHERE known.id IS NULL OR offer.way < known.way
)
SELECT id, way.miles, way.legs, way.previous FROM best
