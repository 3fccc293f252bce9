-- Each search paired with all its possible returns, keeping the cheapest.
WITH searches AS ({{lowest_fares}})
SELECT DISTINCT ON (o.starting_airport, o.destination_airport, o.flight_date, o.search_date)
    o.starting_airport, o.destination_airport, o.flight_date, o.search_date,
    o.fare AS outbound_fare, r.flight_date AS return_date, r.fare AS return_fare,
    o.fare + r.fare AS round_trip_fare
FROM searches o JOIN searches r
    ON r.starting_airport = o.destination_airport AND r.destination_airport = o.starting_airport
    AND r.search_date = o.search_date AND r.flight_date - o.flight_date BETWEEN 2 AND 14
WHERE o.starting_airport <> o.destination_airport
ORDER BY r.fare, r.flight_date
