-- Codes at either end of a quote that are not in the lookup.
WITH uses AS (
    SELECT startingairport AS code, true AS is_start FROM itinerary_history
    UNION ALL
    SELECT destinationairport, false FROM itinerary_history
)
SELECT code AS airport_code, count(*) FILTER (is_start) AS start_count,
    count(*) FILTER (NOT is_start) AS end_count, any_value(a.airport_code) AS likely_code
FROM uses LEFT JOIN airports a ON a.airport_code = upper(trim(code))
WHERE code IS NOT NULL AND code NOT IN (SELECT airport_code FROM airports)
GROUP BY code
