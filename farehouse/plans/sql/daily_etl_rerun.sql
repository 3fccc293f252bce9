-- Silver holds the early files until the third run refreshes it.
WITH quotes AS (
    SELECT segmentsairlinecode AS code, segmentsairlinename AS name,
        file_id IN ({{early_files}}) AS is_early
    FROM ({{split_lines}}) WHERE NOT is_first
), sizes AS (
    SELECT count(*) AS all_rows, count(DISTINCT (code, name)) AS all_airlines,
        count(*) FILTER (is_early) AS early_rows,
        count(DISTINCT (code, name)) FILTER (is_early) AS early_airlines
    FROM quotes
)
SELECT 1 AS run_no, early_rows AS bronze_rows, early_rows AS silver_rows,
    early_airlines AS airline_rows, early_rows AS gold_quotes
FROM sizes
UNION ALL SELECT 2, all_rows, early_rows, early_airlines, early_rows FROM sizes
UNION ALL SELECT 3, all_rows, all_rows, all_airlines, all_rows FROM sizes
