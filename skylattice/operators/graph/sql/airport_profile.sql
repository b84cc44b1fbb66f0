-- Degrees, PageRank, community and component of each airport.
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
), pageranks AS (
    SELECT id, rank / avg(rank) OVER () AS pagerank FROM ranks WHERE step = 10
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
), reaches(id, target) AS (
    SELECT id, id FROM airports
    UNION
    SELECT id, dst FROM reaches JOIN (SELECT DISTINCT src, dst FROM edges) ON src = target
), components AS (
    SELECT there.id, min(there.target) AS component, count(*) AS airports
    FROM reaches AS there JOIN reaches AS back ON back.id = there.target AND back.target = there.id
    GROUP BY there.id
)
SELECT id, in_degree, out_degree, pagerank, label, component
FROM degrees JOIN pageranks USING (id) JOIN labels USING (id) JOIN components USING (id)
