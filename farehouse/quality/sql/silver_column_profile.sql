-- One set of figures per column, turned into rows.
WITH figures AS (
    SELECT {
        data_type: typeof(any_value(COLUMNS(*))),
        null_count: count(*) - count(COLUMNS(*)),
        distinct_count: count(DISTINCT COLUMNS(*)),
        lowest: TRY_CAST(min(COLUMNS(*)) AS DOUBLE),
        highest: TRY_CAST(max(COLUMNS(*)) AS DOUBLE),
        longest: max(length(COLUMNS(*)::VARCHAR))::INTEGER
    } AS "\0"
    FROM itinerary_history
)
SELECT column_name, (cid + 1)::INTEGER AS column_no,
    CASE f.data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
        ELSE lower(f.data_type) END AS data_type,
    f.null_count, f.distinct_count,
    CASE WHEN f.data_type IN ('INTEGER', 'FLOAT') THEN f.lowest END AS min_value,
    CASE WHEN f.data_type IN ('INTEGER', 'FLOAT') THEN f.highest END AS max_value,
    CASE WHEN f.data_type = 'VARCHAR' THEN f.longest END AS max_length
FROM (UNPIVOT figures ON COLUMNS(*) INTO NAME column_name VALUE f)
JOIN pragma_table_info('itinerary_history') ON name = column_name
