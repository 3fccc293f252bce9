-- One row per record and position in its longest list.
SELECT record_id, CAST(n AS INTEGER) AS segment_no, legid,
    TRY_CAST(regexp_extract(departure_epoch[n], '^ *([+-]?[0-9]+)([.][0-9]*)? *$', 1) AS BIGINT)
        AS departure_epoch,
    TRY_CAST(regexp_extract(arrival_epoch[n], '^ *([+-]?[0-9]+)([.][0-9]*)? *$', 1) AS BIGINT)
        AS arrival_epoch,
    nullif(departure_raw[n], '') AS departure_raw,
    nullif(arrival_raw[n], '') AS arrival_raw,
    nullif(departure_airport[n], '') AS departure_airport,
    nullif(arrival_airport[n], '') AS arrival_airport,
    nullif(airline_name[n], '') AS airline_name,
    nullif(airline_code[n], '') AS airline_code,
    nullif(equipment[n], '') AS equipment,
    TRY_CAST(regexp_extract(duration_seconds[n], '^ *([+-]?[0-9]+)([.][0-9]*)? *$', 1) AS INTEGER)
        AS duration_seconds,
    TRY_CAST(regexp_extract(distance[n], '^ *([+-]?[0-9]+)([.][0-9]*)? *$', 1) AS INTEGER)
        AS distance,
    nullif(cabin[n], '') AS cabin
FROM (
    SELECT *, unnest(generate_series(1, greatest(
        len(departure_epoch), len(arrival_epoch), len(departure_raw), len(arrival_raw),
        len(departure_airport), len(arrival_airport), len(airline_name), len(airline_code),
        len(equipment), len(duration_seconds), len(distance), len(cabin)
    ))) AS n
    FROM ({{segment_lists}})
)
