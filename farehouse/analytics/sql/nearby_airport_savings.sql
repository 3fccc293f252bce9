-- Each search joined to the cheaper ones between the same two cities on the same days.
WITH searches AS (
    SELECT s.*, origin.city AS from_city, destination.city AS to_city
    FROM ({{lowest_fares}}) s
    JOIN airports origin ON origin.airport_code = starting_airport
    JOIN airports destination ON destination.airport_code = destination_airport
)
SELECT a.starting_airport, a.destination_airport, flight_date, search_date, a.fare,
    b.starting_airport AS other_starting_airport,
    b.destination_airport AS other_destination_airport,
    b.fare AS other_fare, a.fare - b.fare AS saving
FROM searches a JOIN searches b USING (from_city, to_city, flight_date, search_date)
WHERE b.fare < a.fare
QUALIFY row_number() OVER (
    PARTITION BY a.starting_airport, a.destination_airport, flight_date, search_date
    ORDER BY b.fare, b.starting_airport, b.destination_airport
) = 1
