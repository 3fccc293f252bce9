-- The 100 most quoted routes of the whole feed.
SELECT startingairport AS starting_airport, destinationairport AS destination_airport,
    count(*) AS frequency,
    row_number() OVER (
        ORDER BY count(*) DESC, startingairport NULLS FIRST, destinationairport NULLS FIRST
    )::INTEGER AS route_rank
FROM itinerary_feed
GROUP BY 1, 2
QUALIFY route_rank <= 100
