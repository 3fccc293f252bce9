-- The lowest fares of both sides, joined by itinerary and search day.
WITH kept AS (
    SELECT legid, search_date, min(totalfare) AS fare, true AS found
    FROM itinerary_history GROUP BY 1, 2
), delivered AS (
    SELECT legid, search_date, min(totalfare) AS fare, true AS found
    FROM ({{silver_feed}}) GROUP BY 1, 2
)
SELECT search_date,
    count(*) FILTER (d.found IS NULL) AS silver_only,
    count(*) FILTER (k.found IS NULL) AS feed_only,
    count(*) FILTER (k.found AND d.found AND k.fare IS NOT DISTINCT FROM d.fare) AS same_fare,
    count(*) FILTER (k.found AND d.found AND k.fare IS DISTINCT FROM d.fare) AS changed_fare
FROM kept k FULL JOIN delivered d USING (legid, search_date)
WHERE legid IS NOT NULL AND search_date IS NOT NULL
GROUP BY 1
