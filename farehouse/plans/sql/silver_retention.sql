-- Retiring quotes changes where they are counted, and none of the monthly figures.
SELECT date_trunc('month', search_date)::DATE AS search_month,
    count(*) FILTER (search_date IS NULL OR search_date >= '2023-12-01') AS kept_count,
    count(*) FILTER (search_date < '2023-12-01') AS retired_count,
    min(totalfare)::DOUBLE AS min_price, max(totalfare)::DOUBLE AS max_price,
    avg(totalfare) AS avg_price
FROM itinerary_history
GROUP BY 1
