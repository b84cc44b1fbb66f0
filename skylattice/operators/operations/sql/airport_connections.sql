-- Pairs of an arrival and an onward departure 45 to 180 minutes later.
WITH clocked AS (
    SELECT uniquecarrier, origin, dest,
           (try(make_date(year, month, dayofmonth)) - DATE '1970-01-01') * 1440 AS midnight,
           midnight + crsdeptime // 100 * 60 + crsdeptime % 100 AS departs,
           midnight + crsarrtime // 100 * 60 + crsarrtime % 100 AS lands
    FROM flight_history
    WHERE origin <> dest
      AND crsdeptime BETWEEN 0 AND 2400 AND crsdeptime % 100 < 60
      AND crsarrtime BETWEEN 0 AND 2400 AND crsarrtime % 100 < 60
), arrivals AS (
    SELECT *, lands + if(lands < departs - 180, 1440, 0) AS arrives,
           midnight + unnest([-1440, 0, 1440, 2880]) AS onward_midnight
    FROM clocked
)
SELECT inbound.dest AS airport, count(*) AS connections,
       count(*) FILTER (inbound.uniquecarrier = onward.uniquecarrier) AS same_carrier
FROM arrivals AS inbound
JOIN clocked AS onward ON onward.origin = inbound.dest AND onward.midnight = inbound.onward_midnight
WHERE onward.departs - inbound.arrives BETWEEN 45 AND 180 AND onward.dest <> inbound.origin
GROUP BY inbound.dest
