-- Every line that is not a header, as a silver row.
WITH raw AS (FROM ({{split_lines}}) WHERE NOT is_header)
SELECT * EXCLUDE (file_id, is_first, is_header) FROM ({{silver_fields}})
