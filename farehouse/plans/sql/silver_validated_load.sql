-- The first rule that each record breaks, or whether it is the first of its copies.
WITH raw AS (FROM itinerary_feed), checked AS ({{broken_rules}}), first_copies AS (
    SELECT * EXCLUDE (record_id, landed_at),
        first(record_id ORDER BY landed_at, record_id) AS first_id
    FROM checked GROUP BY ALL
)
SELECT record_id,
    CASE
        WHEN broken_rule IS NOT NULL THEN broken_rule
        WHEN record_id NOT IN (SELECT first_id FROM first_copies) THEN 'duplicate'
        ELSE 'accepted'
    END AS outcome
FROM checked
