-- Every line but a file's first, with its declared types.
WITH raw AS (FROM ({{split_lines}}) WHERE NOT is_first)
SELECT * EXCLUDE (file_id, is_first, is_header) FROM ({{typed_fields}})
