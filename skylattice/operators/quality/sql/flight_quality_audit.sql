-- Breaches per rule.
WITH checks AS (
    SELECT
        (try(make_date(year, month, dayofmonth))
            BETWEEN DATE '1987-01-01' AND DATE '2008-12-31') IS NOT TRUE AS bad_date,
        NOT bad_date
            AND dayofweek IS DISTINCT FROM isodow(try(make_date(year, month, dayofmonth)))
            AS bad_weekday,
        len([clock FOR clock IN [deptime, crsdeptime, arrtime, crsarrtime]
            IF clock < 0 OR clock > 2400 OR clock % 100 > 59]) > 0 AS bad_clock,
        (origin SIMILAR TO '[A-Z]{3}' AND dest SIMILAR TO '[A-Z]{3}') IS NOT TRUE AS bad_airport,
        distance IS NULL OR distance < 1 AS bad_distance,
        (cancelled IN (0, 1) AND diverted IN (0, 1)) IS NOT TRUE AS bad_flag,
        cancelled IS NOT DISTINCT FROM 1
            AND (cancellationcode IN ('A', 'B', 'C', 'D')) IS NOT TRUE AS bad_cancellation_code,
        bad_date OR bad_weekday OR bad_clock OR bad_airport OR bad_distance OR bad_flag
            OR bad_cancellation_code AS "any"
    FROM flight_history
), totals AS (
    SELECT count(nullif(COLUMNS(*), false)), count(*) AS checked FROM checks
)
SELECT rule, failed, checked
FROM totals UNPIVOT (failed FOR rule IN (COLUMNS(* EXCLUDE checked)))
