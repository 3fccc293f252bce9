-- Runs of equal daily fares over history and feed together.
WITH daily AS (
    SELECT legid, search_date, min(totalfare)::DOUBLE AS fare
    FROM (FROM itinerary_history UNION ALL FROM ({{silver_build}}))
    WHERE legid <> '' AND search_date IS NOT NULL AND totalfare > 0
    GROUP BY ALL
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY legid ORDER BY search_date)
        - row_number() OVER (PARTITION BY legid, fare ORDER BY search_date) AS run
    FROM daily
)
SELECT legid, min(search_date) AS valid_from,
    lead(min(search_date)) OVER (PARTITION BY legid ORDER BY min(search_date)) AS valid_to,
    fare, count(*) AS observed_days
FROM numbered
GROUP BY legid, fare, run
