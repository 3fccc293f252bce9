-- Records below the running minimum of their itinerary.
WITH records AS (
    SELECT record_id, landed_at, legid, totalfare::DOUBLE AS fare,
        min(totalfare::DOUBLE) OVER (
            PARTITION BY legid ORDER BY landed_at, record_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS previous_low
    FROM ({{silver_feed}}) WHERE legid <> '' AND totalfare > 0
)
SELECT record_id, legid, fare, previous_low,
    row_number() OVER (PARTITION BY legid ORDER BY landed_at, record_id)::INTEGER AS alert_no
FROM records
WHERE fare < previous_low
