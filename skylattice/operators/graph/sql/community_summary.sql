-- Size, main airport and traffic of each community.
WITH RECURSIVE edges AS (
    SELECT origin AS src, dest AS dst
    FROM flight_network
    WHERE origin IS NOT NULL AND dest IS NOT NULL
), airports AS (
    SELECT src AS id FROM edges UNION SELECT dst FROM edges
), degrees AS (
    SELECT id,
           (SELECT count(*) FROM edges WHERE dst = id) AS in_degree,
           (SELECT count(*) FROM edges WHERE src = id) AS out_degree
    FROM airports
), undirected AS (
    SELECT src, dst FROM edges UNION ALL SELECT dst, src FROM edges
), votes(step, id, label) AS (
    SELECT 0, id, id FROM airports
    UNION ALL
    SELECT step + 1, dst, label
    FROM votes JOIN undirected ON src = id
    WHERE step < 5
    GROUP BY step, dst, label
    QUALIFY row_number() OVER (PARTITION BY dst ORDER BY count(*) DESC, label) = 1
), labels AS (
    SELECT id, label FROM votes WHERE step = 5
), traffic AS (
    SELECT a.label AS from_label, b.label AS to_label
    FROM edges JOIN labels AS a ON a.id = src JOIN labels AS b ON b.id = dst
)
SELECT label, count(*) AS airports,
       first(id ORDER BY in_degree + out_degree DESC, id) AS main_airport,
       (SELECT count(*) FROM traffic WHERE from_label = label AND to_label = from_label)
           AS internal_flights,
       (SELECT count(*) FROM traffic WHERE from_label = label AND to_label <> from_label)
           AS outgoing_flights,
       (SELECT count(*) FROM traffic WHERE to_label = label AND to_label <> from_label)
           AS incoming_flights
FROM labels JOIN degrees USING (id)
GROUP BY label
