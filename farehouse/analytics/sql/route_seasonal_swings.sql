-- Each route's months joined to those one and twelve months earlier.
WITH months AS (
    SELECT starting_airport, destination_airport, flight_month, count(*) AS flight_count,
        avg(fare) AS avg_price
    FROM ({{quotes}}) WHERE has_route AND flight_date IS NOT NULL AND fare > 0
    GROUP BY ALL
)
SELECT t.*, t.avg_price / m.avg_price AS month_ratio, t.avg_price / y.avg_price AS year_ratio
FROM months t
LEFT JOIN months m ON m.starting_airport = t.starting_airport
    AND m.destination_airport = t.destination_airport
    AND m.flight_month = t.flight_month - INTERVAL 1 MONTH
LEFT JOIN months y ON y.starting_airport = t.starting_airport
    AND y.destination_airport = t.destination_airport
    AND y.flight_month = t.flight_month - INTERVAL 12 MONTH
