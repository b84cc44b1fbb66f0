-- Each airport's smallest linked airport. Only a local minimum can be one, so searches start there.
WITH RECURSIVE edges AS (
    SELECT origin AS src, dest AS dst
    FROM flight_network
    WHERE origin IS NOT NULL AND dest IS NOT NULL
), airports AS (
    SELECT src AS id FROM edges UNION SELECT dst FROM edges
), links AS (
    SELECT src, dst FROM edges WHERE src <> dst UNION SELECT dst, src FROM edges WHERE src <> dst
), linked(start, id) AS (
    SELECT id, id FROM airports WHERE id NOT IN (SELECT src FROM links WHERE dst < src)
    UNION
    SELECT start, dst FROM linked JOIN links ON src = id WHERE dst > start
)
SELECT id, min(start) AS component, count(*) OVER (PARTITION BY min(start)) AS airports
FROM linked
GROUP BY id
