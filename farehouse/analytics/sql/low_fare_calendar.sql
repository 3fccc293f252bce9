-- The daily lows of each route and flight day, picked by date and by fare.
WITH lows AS (
    SELECT *, max(search_date) OVER (
        PARTITION BY starting_airport, destination_airport, flight_date
    ) AS last_search_date
    FROM ({{lowest_fares}})
)
SELECT starting_airport, destination_airport, flight_date, last_search_date,
    first(fare ORDER BY search_date DESC) AS last_fare,
    first(fare ORDER BY search_date DESC) FILTER (search_date <= last_search_date - 7)
        AS week_before_fare,
    min(fare) AS best_fare, first(search_date ORDER BY fare, search_date) AS best_search_date
FROM lows
GROUP BY 1, 2, 3, 4
