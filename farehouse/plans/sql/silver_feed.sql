-- The feed as silver rows, with record_id and landed_at.
WITH raw AS (FROM itinerary_feed)
FROM ({{silver_fields}})
