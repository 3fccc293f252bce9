-- Line counts per file; copies are found by comparing whole contents.
WITH files AS (
    SELECT file_id, count(*) AS line_count, bool_or(is_first AND is_header) AS has_header,
        count(*) FILTER (is_header AND NOT is_first) AS extra_headers,
        count(*) FILTER (line_text = '') AS empty_lines,
        count(*) FILTER (line_text <> '' AND len(string_split(line_text, ',')) < 27) AS short_lines,
        count(*) FILTER (len(string_split(line_text, ',')) > 27) AS long_lines,
        count(*) FILTER (contains(line_text, '"')) AS quoted_lines,
        string_agg(line_text || chr(10), '' ORDER BY line_no) AS content
    FROM ({{marked_lines}})
    GROUP BY 1
)
SELECT * EXCLUDE (content),
    nullif(min(file_id) OVER (PARTITION BY content), file_id) AS duplicate_of
FROM files
