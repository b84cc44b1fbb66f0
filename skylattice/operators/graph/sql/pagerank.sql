-- Ten iterations of PageRank, scaled to a mean of 1.
WITH RECURSIVE edges AS (
    SELECT origin AS src, dest AS dst
    FROM flight_network
    WHERE origin IS NOT NULL AND dest IS NOT NULL
), airports AS (
    SELECT src AS id FROM edges UNION SELECT dst FROM edges
), shares AS (
    SELECT src, dst, 1 / count(*) OVER (PARTITION BY src) AS share FROM edges
    UNION ALL
    SELECT id, id, 0 FROM airports
), ranks(step, id, rank) AS (
    SELECT 0, id, 1::DOUBLE FROM airports
    UNION ALL
    SELECT step + 1, dst, 0.15 + 0.85 * sum(rank * share)
    FROM ranks JOIN shares ON src = id
    WHERE step < 10
    GROUP BY step, dst
)
SELECT id, rank / avg(rank) OVER () AS pagerank FROM ranks WHERE step = 10
