-- Flights per month number.
SELECT month, count(*) AS flights
FROM flight_history
GROUP BY month
ORDER BY month NULLS LAST
