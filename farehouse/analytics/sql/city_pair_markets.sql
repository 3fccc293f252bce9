-- Quotes by the unordered pair of their cities.
SELECT least(a.city, b.city) AS city_a, greatest(a.city, b.city) AS city_b,
    count(*) AS flight_count, count(*) FILTER (a.city < b.city) AS a_to_b_count,
    count(DISTINCT (startingairport, destinationairport)) AS route_count,
    avg(totalfare) AS avg_price
FROM itinerary_history
JOIN airports a ON a.airport_code = startingairport
JOIN airports b ON b.airport_code = destinationairport
WHERE a.city <> b.city
GROUP BY 1, 2
