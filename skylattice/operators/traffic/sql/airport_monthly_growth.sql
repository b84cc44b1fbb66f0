-- Each airport's gapless monthly movements against the month and the year before.
WITH movements AS (
    SELECT year, month, unnest([origin, dest]) AS airport, distance FROM flight_history
), counts AS (
    SELECT airport, make_date(year, month, 1) AS first_day, count(*) AS movements
    FROM movements
    WHERE airport IS NOT NULL AND year BETWEEN 1987 AND 2008 AND month BETWEEN 1 AND 12
    GROUP BY ALL
), months AS (
    SELECT airport,
           unnest(generate_series(min(first_day), max(first_day), INTERVAL 1 MONTH))::DATE
               AS first_day
    FROM counts
    GROUP BY airport
), filled AS (
    SELECT airport, first_day, coalesce(movements, 0) AS movements
    FROM months LEFT JOIN counts USING (airport, first_day)
)
SELECT airport, year(first_day)::INT AS year, month(first_day)::INT AS month, movements,
       movements - lag(movements) OVER series AS monthly_change,
       movements / nullif(lag(movements, 12) OVER series, 0) AS yearly_ratio
FROM filled
WINDOW series AS (PARTITION BY airport ORDER BY first_day)
