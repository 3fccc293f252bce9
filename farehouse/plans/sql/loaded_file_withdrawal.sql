-- The monthly fares without the files that lack a header or repeat an earlier one.
SELECT month(flight_date)::INTEGER AS month,
    count(*) FILTER (NOT is_sound) AS removed_count, count(*) FILTER (is_sound) AS flight_count,
    (min(totalfare) FILTER (is_sound))::DOUBLE AS min_price,
    (max(totalfare) FILTER (is_sound))::DOUBLE AS max_price,
    avg(totalfare) FILTER (is_sound) AS avg_price
FROM ({{silver_lines}})
JOIN (
    SELECT file_id, has_header AND duplicate_of IS NULL AS is_sound FROM ({{csv_file_audit}})
) USING (file_id)
GROUP BY 1
