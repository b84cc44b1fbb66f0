-- Ten iterations of PageRank that resets to the busiest hub, scaled to a sum of 1.
WITH RECURSIVE edges AS (
    SELECT origin AS src, dest AS dst
    FROM flight_network
    WHERE origin IS NOT NULL AND dest IS NOT NULL
), airports AS (
    SELECT src AS id FROM edges UNION SELECT dst FROM edges
), hubs AS (
    SELECT src AS hub FROM edges GROUP BY src ORDER BY count(*) DESC, src LIMIT 1
), shares AS (
    SELECT src, dst, 1 / count(*) OVER (PARTITION BY src) AS share FROM edges
    UNION ALL
    SELECT id, id, 0 FROM airports
), scores(step, id, score) AS (
    SELECT 0, id, (id IN (FROM hubs))::DOUBLE FROM airports
    UNION ALL
    SELECT step + 1, dst, if(dst IN (FROM hubs), 0.15, 0) + 0.85 * sum(score * share)
    FROM scores JOIN shares ON src = id
    WHERE step < 10
    GROUP BY step, dst
)
SELECT id, score / sum(score) OVER () AS score FROM scores WHERE step = 10
