-- The search days of one load of all files.
SELECT search_date, count(*) AS row_count, count(DISTINCT file_id) AS file_count,
    avg(totalfare) AS avg_price
FROM ({{silver_lines}})
GROUP BY 1
