-- The typed lines of the early files, and then of all, by ticket conditions.
WITH raw AS (FROM ({{split_lines}}) WHERE NOT is_first),
bronze AS (FROM ({{typed_fields}}))
SELECT stage, isbasiceconomy, isrefundable, isnonstop, count(*) AS row_count,
    count(*) FILTER (legid = '') AS empty_id_count, avg(totalfare) AS avg_price,
    sum(seatsremaining)::BIGINT AS seat_total,
    max(segmentsdeparturetimeepochseconds) AS max_departure_epoch
FROM (
    SELECT 1 AS stage, * FROM bronze WHERE file_id IN ({{early_files}})
    UNION ALL SELECT 2, * FROM bronze
)
GROUP BY ALL
