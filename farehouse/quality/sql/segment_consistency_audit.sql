-- The five kinds of contradiction, from the lists and from neighbouring segments.
WITH lists AS ({{segment_lists}}),
segments AS (
    SELECT *, lead(departure_airport) OVER trip AS next_airport,
        lead(departure_epoch) OVER trip AS next_epoch
    FROM ({{itinerary_segments}})
    WINDOW trip AS (PARTITION BY record_id ORDER BY segment_no)
)
SELECT record_id, 'uneven_lists' AS problem FROM lists
WHERE len(list_distinct([
    len(departure_epoch), len(arrival_epoch), len(departure_raw), len(arrival_raw),
    len(departure_airport), len(arrival_airport), len(airline_name), len(airline_code),
    len(duration_seconds), len(distance), len(cabin)
])) > 1
UNION
SELECT record_id, 'wrong_endpoints' FROM lists
WHERE nullif(departure_airport[1], '') <> startingairport
   OR nullif(arrival_airport[-1], '') <> destinationairport
UNION
SELECT record_id, 'broken_chain' FROM segments WHERE arrival_airport <> next_airport
UNION
SELECT record_id, 'time_order' FROM segments
WHERE arrival_epoch <= departure_epoch OR arrival_epoch > next_epoch
UNION
SELECT record_id, 'nonstop_flag' FROM lists
WHERE (lower(isnonstop) = 'true' AND len(departure_airport) > 1)
   OR (lower(isnonstop) = 'false' AND len(departure_airport) = 1)
