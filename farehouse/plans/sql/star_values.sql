-- What the facts of the star and their members say, without the ids.
SELECT load_no, search_date, basefare, totalfare, seatsremaining,
    legid, flight_date, travelduration, isnonstop,
    startingairport, destinationairport,
    segmentsairlinecode, segmentsairlinename,
    farebasiscode, segmentscabincode, isbasiceconomy, isrefundable
FROM (
    SELECT 1 AS load_no, * FROM itinerary_history
    UNION ALL BY NAME SELECT 2 AS load_no, * FROM ({{silver_feed}})
)
