-- The history with the reported values laid over it, and the flights that only reports know.
WITH reported AS (
    SELECT year, month, dayofmonth, uniquecarrier, flightnum, origin,
           arg_max(
               COLUMNS(* EXCLUDE (year, month, dayofmonth, uniquecarrier, flightnum, origin)),
               (kind = 'correction', reported_at, report_id)
           )
    FROM flight_reports
    WHERE COLUMNS('^(year|month|dayofmonth|uniquecarrier|flightnum|origin)$') IS NOT NULL
    GROUP BY year, month, dayofmonth, uniquecarrier, flightnum, origin
), merged AS (
    SELECT h.given,
           year,
           month,
           dayofmonth,
           coalesce(r.dayofweek, h.dayofweek) AS dayofweek,
           coalesce(r.deptime, h.deptime) AS deptime,
           coalesce(r.crsdeptime, h.crsdeptime) AS crsdeptime,
           coalesce(r.arrtime, h.arrtime) AS arrtime,
           coalesce(r.crsarrtime, h.crsarrtime) AS crsarrtime,
           uniquecarrier,
           flightnum,
           coalesce(r.tailnum, h.tailnum) AS tailnum,
           coalesce(r.actualelapsedtime, h.actualelapsedtime) AS actualelapsedtime,
           coalesce(r.crselapsedtime, h.crselapsedtime) AS crselapsedtime,
           coalesce(r.airtime, h.airtime) AS airtime,
           coalesce(r.arrdelay, h.arrdelay) AS arrdelay,
           coalesce(r.depdelay, h.depdelay) AS depdelay,
           origin,
           coalesce(r.dest, h.dest) AS dest,
           coalesce(r.distance, h.distance) AS distance,
           coalesce(r.taxiin, h.taxiin) AS taxiin,
           coalesce(r.taxiout, h.taxiout) AS taxiout,
           coalesce(r.cancelled, h.cancelled) AS cancelled,
           coalesce(r.cancellationcode, h.cancellationcode) AS cancellationcode,
           coalesce(r.diverted, h.diverted) AS diverted,
           coalesce(r.carrierdelay, h.carrierdelay) AS carrierdelay,
           coalesce(r.weatherdelay, h.weatherdelay) AS weatherdelay,
           coalesce(r.nasdelay, h.nasdelay) AS nasdelay,
           coalesce(r.securitydelay, h.securitydelay) AS securitydelay,
           coalesce(r.lateaircraftdelay, h.lateaircraftdelay) AS lateaircraftdelay
    FROM (SELECT *, flight_history AS given FROM flight_history) h
    FULL JOIN reported r USING (year, month, dayofmonth, uniquecarrier, flightnum, origin)
)
SELECT * EXCLUDE (given, result) RENAME (origin AS src, dest AS dst),
       CASE WHEN given IS NULL THEN 'inserted'
            WHEN given IS DISTINCT FROM result THEN 'updated'
            ELSE 'unchanged' END AS change
FROM (SELECT *, struct_pack(*COLUMNS(* EXCLUDE (given))) AS result FROM merged)
