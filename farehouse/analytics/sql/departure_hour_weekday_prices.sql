-- Mean fares by written departure hour and weekday of the flight.
SELECT starting_airport, TRY_CAST(segmentsdeparturetimeraw[12:13] AS INTEGER) AS departure_hour,
    count(*) AS flight_count,
    avg(fare) FILTER (isodow(flight_date) = 1) AS mon_price,
    avg(fare) FILTER (isodow(flight_date) = 2) AS tue_price,
    avg(fare) FILTER (isodow(flight_date) = 3) AS wed_price,
    avg(fare) FILTER (isodow(flight_date) = 4) AS thu_price,
    avg(fare) FILTER (isodow(flight_date) = 5) AS fri_price,
    avg(fare) FILTER (isodow(flight_date) = 6) AS sat_price,
    avg(fare) FILTER (isodow(flight_date) = 7) AS sun_price
FROM ({{quotes}})
WHERE starting_airport IS NOT NULL AND flight_date IS NOT NULL AND fare > 0
  AND regexp_matches(segmentsdeparturetimeraw, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:')
  AND departure_hour < 24
GROUP BY 1, 2
