-- The first departure and the last arrival on the clocks of their airports.
WITH segments AS ({{itinerary_segments}}),
zones AS (FROM airports WHERE time_zone IN (SELECT name FROM pg_timezone_names()))
SELECT r.record_id,
    strftime(timezone(a.time_zone, to_timestamp(d.departure_epoch)), '%Y-%m-%d %H:%M:%S')
        AS departure_local,
    strftime(timezone(b.time_zone, to_timestamp(e.arrival_epoch)), '%Y-%m-%d %H:%M:%S')
        AS arrival_local,
    e.arrival_epoch - d.departure_epoch AS trip_seconds
FROM ({{segment_lists}}) r
LEFT JOIN segments d ON d.record_id = r.record_id AND d.segment_no = 1
    AND d.departure_epoch BETWEEN 0 AND 4102444799
LEFT JOIN segments e ON e.record_id = r.record_id AND e.segment_no = len(r.arrival_epoch)
    AND e.arrival_epoch BETWEEN 0 AND 4102444799
LEFT JOIN zones a ON a.airport_code = r.startingairport
LEFT JOIN zones b ON b.airport_code = r.destinationairport
