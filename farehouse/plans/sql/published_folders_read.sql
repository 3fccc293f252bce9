-- What the four folders hold after a run on the early files and after one on all.
WITH silver AS (FROM ({{silver_lines}})),
quotes AS (
    SELECT 1 AS run_no, * FROM silver WHERE file_id IN ({{early_files}})
    UNION ALL SELECT 2, * FROM silver
), stored AS (
    SELECT run_no, 'silver' AS folder, 1 AS quotes, totalfare::DOUBLE AS price FROM quotes
    UNION ALL
    SELECT run_no, 'avg_price_by_airline', count(*), avg(totalfare) FROM quotes
    GROUP BY run_no, segmentsairlinecode, segmentsairlinename
    UNION ALL
    SELECT run_no, 'frequent_routes', count(*), NULL FROM quotes
    GROUP BY run_no, startingairport, destinationairport
    QUALIFY row_number() OVER (PARTITION BY run_no ORDER BY count(*) DESC) <= 100
    UNION ALL
    SELECT run_no, 'price_distribution_by_month', count(*), avg(totalfare) FROM quotes
    GROUP BY run_no, month(flight_date)
), folders AS (
    SELECT run_no, unnest([
        'silver', 'avg_price_by_airline', 'frequent_routes', 'price_distribution_by_month'
    ]) AS folder
    FROM (VALUES (1), (2)) runs(run_no)
)
SELECT run_no, folder, count(quotes) AS row_count,
    coalesce(sum(quotes), 0)::BIGINT AS quote_total, max(price) AS top_price
FROM folders LEFT JOIN stored USING (run_no, folder)
GROUP BY 1, 2
