-- The longest run of whole characters that fits in 1,024 bytes.
WITH files AS (
    SELECT file_id, string_agg(line_text || chr(10), '' ORDER BY line_no) AS content
    FROM itinerary_lines GROUP BY 1
), heads AS (
    SELECT file_id, strlen(content) AS size_bytes, left(content, 1024) AS head FROM files
)
SELECT file_id, size_bytes,
    left(head, len([n FOR n IN generate_series(1, 1024) IF strlen(left(head, n)) <= 1024]))
        AS preview
FROM heads
