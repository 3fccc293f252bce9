-- Records below the lowest decile of their route's history.
WITH thresholds AS (
    SELECT startingairport, destinationairport,
        list(totalfare::DOUBLE ORDER BY totalfare)[(count(*) + 9) // 10] AS threshold
    FROM itinerary_history WHERE totalfare > 0
    GROUP BY 1, 2 HAVING count(*) >= 20
)
SELECT record_id, startingairport AS starting_airport, destinationairport AS destination_airport,
    totalfare::DOUBLE AS fare, threshold
FROM ({{silver_feed}}) JOIN thresholds USING (startingairport, destinationairport)
WHERE totalfare > 0 AND totalfare < threshold
