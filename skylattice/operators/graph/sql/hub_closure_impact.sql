-- The pieces that are left around each hub without it. Each piece holds a neighbour of the hub.
WITH RECURSIVE edges AS (
    SELECT origin AS src, dest AS dst
    FROM flight_network
    WHERE origin IS NOT NULL AND dest IS NOT NULL
), hubs AS (
    SELECT src AS hub FROM edges GROUP BY src ORDER BY count(*) DESC, src LIMIT 5
), links AS (
    SELECT src, dst FROM edges WHERE src <> dst UNION SELECT dst, src FROM edges WHERE src <> dst
), linked(hub, start, id) AS (
    SELECT hub, dst, dst FROM hubs JOIN links ON src = hub
    UNION
    SELECT hub, start, dst FROM linked JOIN links ON src = id WHERE dst <> hub
), pieces AS (
    SELECT hub, count(*) AS size
    FROM (SELECT hub, min(start) AS piece FROM linked GROUP BY hub, id)
    GROUP BY hub, piece
)
SELECT hub, coalesce(sum(size), 0)::BIGINT AS connected, count(size) AS pieces,
       coalesce(max(size), 0) AS largest_piece, connected - largest_piece AS cut_off
FROM hubs LEFT JOIN pieces USING (hub)
GROUP BY hub
