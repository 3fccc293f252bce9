-- The monthly fares of an uninterrupted run.
SELECT month(flight_date)::INTEGER AS month, min(totalfare)::DOUBLE AS min_price,
    max(totalfare)::DOUBLE AS max_price, avg(totalfare) AS avg_price, count(*) AS flight_count
FROM ({{silver_lines}})
GROUP BY 1
