-- Linked pairs among each airport's neighbours.
WITH edges AS (
    SELECT origin AS src, dest AS dst
    FROM flight_network
    WHERE origin IS NOT NULL AND dest IS NOT NULL
), airports AS (
    SELECT src AS id FROM edges UNION SELECT dst FROM edges
), links AS (
    SELECT src, dst FROM edges WHERE src <> dst UNION SELECT dst, src FROM edges WHERE src <> dst
), corners AS (
    SELECT one.src AS corner
    FROM links AS one
    JOIN links AS other ON other.src = one.src AND one.dst < other.dst
    JOIN links AS across ON across.src = one.dst AND across.dst = other.dst
), counts AS (
    SELECT id,
           (SELECT count(*) FROM links WHERE src = id) AS neighbours,
           (SELECT count(*) FROM corners WHERE corner = id) AS linked_pairs
    FROM airports
)
SELECT *, if(neighbours < 2, 0, 2 * linked_pairs / (neighbours * (neighbours - 1))) AS coefficient
FROM counts
