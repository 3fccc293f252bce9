-- The per-segment fields of the feed as lists.
SELECT record_id, legid, startingairport, destinationairport, isnonstop,
    coalesce(string_split(nullif(segmentsdeparturetimeepochseconds, ''), '||'), [])
        AS departure_epoch,
    coalesce(string_split(nullif(segmentsarrivaltimeepochseconds, ''), '||'), [])
        AS arrival_epoch,
    coalesce(string_split(nullif(segmentsdeparturetimeraw, ''), '||'), []) AS departure_raw,
    coalesce(string_split(nullif(segmentsarrivaltimeraw, ''), '||'), []) AS arrival_raw,
    coalesce(string_split(nullif(segmentsdepartureairportcode, ''), '||'), []) AS departure_airport,
    coalesce(string_split(nullif(segmentsarrivalairportcode, ''), '||'), []) AS arrival_airport,
    coalesce(string_split(nullif(segmentsairlinename, ''), '||'), []) AS airline_name,
    coalesce(string_split(nullif(segmentsairlinecode, ''), '||'), []) AS airline_code,
    coalesce(string_split(nullif(segmentsequipmentdescription, ''), '||'), []) AS equipment,
    coalesce(string_split(nullif(segmentsdurationinseconds, ''), '||'), []) AS duration_seconds,
    coalesce(string_split(nullif(segmentsdistance, ''), '||'), []) AS distance,
    coalesce(string_split(nullif(segmentscabincode, ''), '||'), []) AS cabin
FROM itinerary_feed
