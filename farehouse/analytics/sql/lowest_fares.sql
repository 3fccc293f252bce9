-- The lowest positive fare of each search.
SELECT starting_airport, destination_airport, flight_date, search_date, min(fare) AS fare
FROM ({{quotes}})
WHERE has_search AND fare > 0
GROUP BY ALL
