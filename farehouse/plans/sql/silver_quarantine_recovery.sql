-- A faulty record is recovered if, once mended, it is the first of a set of valid copies of which
-- none was accepted.
WITH outcomes AS ({{silver_validated_load}}), raw AS (
    SELECT * REPLACE (
        regexp_replace(searchdate, '^ *(\d\d)/(\d\d)/(\d{4}) *$', '\3-\1-\2') AS searchdate,
        regexp_replace(flightdate, '^ *(\d\d)/(\d\d)/(\d{4}) *$', '\3-\1-\2') AS flightdate,
        upper(regexp_extract(startingairport, '^ *([a-zA-Z]{3}) *$', 1)) AS startingairport,
        upper(regexp_extract(destinationairport, '^ *([a-zA-Z]{3}) *$', 1)) AS destinationairport,
        regexp_replace(basefare, '^ *[$]', '') AS basefare,
        regexp_replace(totalfare, '^ *[$]', '') AS totalfare
    )
    FROM itinerary_feed JOIN outcomes USING (record_id)
), recovered AS (
    SELECT * EXCLUDE (record_id, landed_at, outcome),
        first(record_id ORDER BY landed_at, record_id) AS first_id
    FROM ({{broken_rules}}) WHERE broken_rule IS NULL
    GROUP BY ALL
    HAVING NOT bool_or(outcome = 'accepted')
)
SELECT record_id, outcome AS reason, first_id IS NOT NULL AS recovered,
    search_date, flight_date, startingairport, destinationairport, totalfare
FROM outcomes LEFT JOIN recovered ON first_id = record_id
WHERE outcome <> 'accepted'
