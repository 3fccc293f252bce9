-- The first record of each set with equal fields.
SELECT first_id AS record_id, legid, searchdate, totalfare
FROM (
    SELECT * EXCLUDE (record_id, landed_at),
        first(record_id ORDER BY landed_at, record_id) AS first_id
    FROM itinerary_feed GROUP BY ALL
)
