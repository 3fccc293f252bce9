-- Keys with several rows, and how many of the rows differ.
SELECT legid, search_date, count(*) AS row_count, count(DISTINCT quote) AS version_count,
    min(totalfare)::DOUBLE AS min_price, max(totalfare)::DOUBLE AS max_price
FROM itinerary_history quote
WHERE legid IS NOT NULL AND search_date IS NOT NULL
GROUP BY 1, 2
HAVING count(*) > 1
