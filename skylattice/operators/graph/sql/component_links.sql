-- The traffic between strongly connected components.
WITH RECURSIVE edges AS (
    SELECT origin AS src, dest AS dst
    FROM flight_network
    WHERE origin IS NOT NULL AND dest IS NOT NULL
), airports AS (
    SELECT src AS id FROM edges UNION SELECT dst FROM edges
), reaches(id, target) AS (
    SELECT id, id FROM airports
    UNION
    SELECT id, dst FROM reaches JOIN (SELECT DISTINCT src, dst FROM edges) ON src = target
), components AS (
    SELECT there.id, min(there.target) AS component, count(*) AS airports
    FROM reaches AS there JOIN reaches AS back ON back.id = there.target AND back.target = there.id
    GROUP BY there.id
)
SELECT a.component AS src_component, b.component AS dst_component,
       count(*) AS flights, count(DISTINCT (src, dst)) AS routes
FROM edges JOIN components AS a ON a.id = src JOIN components AS b ON b.id = dst
WHERE a.component <> b.component
GROUP BY ALL
