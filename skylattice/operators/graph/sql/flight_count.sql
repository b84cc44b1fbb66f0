-- The number of edges.
WITH edges AS (
    SELECT origin AS src, dest AS dst
    FROM flight_history
    WHERE origin IS NOT NULL AND dest IS NOT NULL
)
SELECT count(*) AS flights FROM edges
