-- The three cheapest itineraries of each search.
SELECT starting_airport, destination_airport, flight_date, search_date,
    row_number() OVER (same_search ORDER BY min(totalfare), legid)::INTEGER AS offer_rank,
    legid, min(totalfare)::DOUBLE AS fare, count(*) OVER same_search AS offer_count
FROM ({{quotes}})
WHERE has_search AND legid <> '' AND totalfare > 0
GROUP BY starting_airport, destination_airport, flight_date, search_date, legid
WINDOW same_search AS (PARTITION BY starting_airport, destination_airport, flight_date, search_date)
QUALIFY offer_rank <= 3
