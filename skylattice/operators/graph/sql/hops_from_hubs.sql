-- Breadth-first search from each of the five busiest hubs.
WITH RECURSIVE edges AS (
    SELECT origin AS src, dest AS dst
    FROM flight_network
    WHERE origin IS NOT NULL AND dest IS NOT NULL
), hubs AS (
    SELECT src AS hub FROM edges GROUP BY src ORDER BY count(*) DESC, src LIMIT 5
), reached(hub, id, hops) USING KEY (hub, id) AS (
    SELECT hub, hub, 0 FROM hubs
    UNION ALL
    SELECT DISTINCT hub, dst, hops + 1
    FROM reached AS frontier JOIN edges ON src = id
    WHERE NOT EXISTS (
        FROM recurring.reached AS seen WHERE seen.hub = frontier.hub AND seen.id = dst
    )
)
SELECT hub, id, hops FROM reached
