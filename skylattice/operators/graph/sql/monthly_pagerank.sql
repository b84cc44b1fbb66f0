-- Ten iterations of PageRank within each calendar month.
WITH RECURSIVE edges AS (
    SELECT year, month, origin AS src, dest AS dst
    FROM flight_history
    WHERE origin IS NOT NULL AND dest IS NOT NULL AND year IS NOT NULL AND month BETWEEN 1 AND 12
), airports AS (
    SELECT year, month, src AS id FROM edges UNION SELECT year, month, dst FROM edges
), shares AS (
    SELECT *, 1 / count(*) OVER (PARTITION BY year, month, src) AS share FROM edges
    UNION ALL
    SELECT year, month, id, id, 0 FROM airports
), ranks(step, year, month, src, rank) AS (
    SELECT 0, year, month, id, 1::DOUBLE FROM airports
    UNION ALL
    SELECT step + 1, year, month, dst, 0.15 + 0.85 * sum(rank * share)
    FROM ranks JOIN shares USING (year, month, src)
    WHERE step < 10
    GROUP BY step, year, month, dst
)
SELECT year, month, src AS id, rank / avg(rank) OVER (PARTITION BY year, month) AS pagerank
FROM ranks
WHERE step = 10
