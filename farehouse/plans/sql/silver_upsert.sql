-- The last record of each key, and the history rows that none replaces.
WITH winners AS (
    SELECT * EXCLUDE (record_id, landed_at) FROM ({{silver_feed}})
    WHERE legid <> '' AND search_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY legid, search_date ORDER BY landed_at DESC, record_id DESC
    ) = 1
)
SELECT * FROM itinerary_history ANTI JOIN winners USING (legid, search_date)
UNION ALL
SELECT * FROM winners
