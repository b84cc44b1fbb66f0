-- The number of vertices.
WITH edges AS (
    SELECT origin AS src, dest AS dst
    FROM flight_history
    WHERE origin IS NOT NULL AND dest IS NOT NULL
), airports AS (
    SELECT src AS id FROM edges UNION SELECT dst FROM edges
)
SELECT count(*) AS airports FROM airports
