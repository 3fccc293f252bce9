-- The contents of the five tables of the daily job.
WITH silver AS ({{silver_lines}})
SELECT 'bronze_itineraries' AS table_name, NULL::VARCHAR AS key1, NULL::VARCHAR AS key2,
    count(*) AS row_count, NULL::DOUBLE AS avg_price
FROM silver
UNION ALL
SELECT 'silver_itineraries', NULL, NULL, count(*), NULL FROM silver
UNION ALL
SELECT 'gold_avg_price_by_airline', segmentsairlinecode, segmentsairlinename, count(*),
    avg(totalfare)
FROM silver GROUP BY 2, 3
UNION ALL (
    SELECT 'gold_frequent_routes', startingairport, destinationairport, count(*), NULL
    FROM silver GROUP BY 2, 3 ORDER BY 4 DESC, 2 NULLS FIRST, 3 NULLS FIRST LIMIT 100
)
UNION ALL
SELECT 'gold_price_distribution_by_month', month(flight_date)::VARCHAR, NULL, count(*),
    avg(totalfare)
FROM silver GROUP BY 2
