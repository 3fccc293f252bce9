-- Every line but a file's first as a silver row, with its file_id.
WITH raw AS (FROM ({{split_lines}}) WHERE NOT is_first)
FROM ({{silver_fields}})
