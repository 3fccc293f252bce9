-- One silver row per feed record.
SELECT * EXCLUDE (record_id, landed_at) FROM ({{silver_feed}})
