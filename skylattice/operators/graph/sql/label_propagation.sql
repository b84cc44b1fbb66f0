-- Five iterations of label propagation.
WITH RECURSIVE edges AS (
    SELECT origin AS src, dest AS dst
    FROM flight_network
    WHERE origin IS NOT NULL AND dest IS NOT NULL
), airports AS (
    SELECT src AS id FROM edges UNION SELECT dst FROM edges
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
)
SELECT id, label FROM labels
ORDER BY label DESC, id
