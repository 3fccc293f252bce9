-- Distinct flights with their latest sighting.
SELECT airline_code, departure_airport, arrival_airport, departure_epoch,
    last(arrival_epoch ORDER BY landed_at, record_id, segment_no) AS arrival_epoch,
    last(equipment ORDER BY landed_at, record_id, segment_no) AS equipment,
    count(*) AS sighting_count, count(DISTINCT legid) AS itinerary_count
FROM ({{itinerary_segments}})
JOIN (SELECT record_id, landed_at FROM itinerary_feed) USING (record_id)
WHERE airline_code IS NOT NULL AND departure_airport IS NOT NULL
  AND arrival_airport IS NOT NULL AND departure_epoch IS NOT NULL
GROUP BY 1, 2, 3, 4
