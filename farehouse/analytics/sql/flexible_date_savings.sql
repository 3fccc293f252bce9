-- Each search joined to the cheaper ones of its route within three days of its flight.
WITH searches AS ({{lowest_fares}})
SELECT a.*, b.flight_date AS other_flight_date, b.fare AS other_fare, a.fare - b.fare AS saving
FROM searches a JOIN searches b USING (starting_airport, destination_airport, search_date)
WHERE b.fare < a.fare AND abs(b.flight_date - a.flight_date) <= 3
QUALIFY row_number() OVER (
    PARTITION BY starting_airport, destination_airport, search_date, a.flight_date
    ORDER BY b.fare, b.flight_date
) = 1
