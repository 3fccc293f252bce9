-- The most recently searched record of each itinerary.
SELECT DISTINCT ON (legid) legid, record_id, search_date, flight_date, totalfare::DOUBLE AS fare,
    seatsremaining AS seats_remaining, count(*) OVER (PARTITION BY legid) AS quote_count
FROM ({{silver_feed}})
WHERE legid <> '' AND search_date IS NOT NULL
ORDER BY search_date DESC, landed_at DESC, record_id DESC
