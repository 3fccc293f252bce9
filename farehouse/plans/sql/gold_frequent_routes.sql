-- The 100 most quoted routes.
SELECT startingairport AS starting_airport, destinationairport AS destination_airport,
    count(*) AS frequency
FROM itinerary_history
GROUP BY 1, 2
ORDER BY 3 DESC, 1 NULLS FIRST, 2 NULLS FIRST
LIMIT 100
