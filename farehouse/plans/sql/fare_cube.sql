-- All subtotals of first carrier, route and month.
WITH quotes AS (
    SELECT nullif(string_split(segmentsairlinecode, '||')[1], '') AS airline_code,
        startingairport AS starting_airport, destinationairport AS destination_airport,
        month(flight_date)::INTEGER AS month, totalfare::DOUBLE AS fare
    FROM itinerary_history
)
SELECT grouping(airline_code, starting_airport, month)::INTEGER AS rolled_up,
    airline_code, starting_airport, destination_airport, month, count(*) AS flight_count,
    min(fare) AS min_price, max(fare) AS max_price, avg(fare) AS avg_price
FROM quotes
GROUP BY CUBE (airline_code, (starting_airport, destination_airport), month)
HAVING count(*) > 0
