-- Delivered days come from the feed and all others from the history.
WITH delivered AS (FROM ({{silver_feed}}) WHERE search_date >= DATE '2024-02-23')
SELECT search_date, true AS restated, count(*) AS row_count, avg(totalfare) AS avg_price
FROM delivered GROUP BY 1
UNION ALL
SELECT search_date, false, count(*), avg(totalfare)
FROM itinerary_history ANTI JOIN delivered USING (search_date) GROUP BY 1
