-- Each airport's three unserved destinations with the most transfer airports.
WITH routes AS (
    SELECT DISTINCT origin AS src, dest AS dst FROM flight_network WHERE origin <> dest
), trips AS (
    SELECT a.src, b.dst, count(*) AS transfer_airports, min(a.dst) AS via
    FROM routes a JOIN routes b ON a.dst = b.src AND a.src <> b.dst
    GROUP BY ALL
)
SELECT src, dst,
       (row_number() OVER (PARTITION BY src ORDER BY transfer_airports DESC, dst))::INT AS rank,
       transfer_airports, via
FROM trips ANTI JOIN routes USING (src, dst)
QUALIFY rank <= 3
