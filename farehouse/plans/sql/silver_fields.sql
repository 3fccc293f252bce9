-- The text fields of a relation called raw, as silver columns.
SELECT * RENAME (
    searchdate AS search_date,
    flightdate AS flight_date,
    segmentsdeparturetimeepochseconds AS departure_time,
    segmentsarrivaltimeepochseconds AS arrival_time
)
FROM (
  SELECT * REPLACE (
    CASE WHEN ltrim(searchdate) NOT LIKE '0000%' THEN TRY_CAST(
        regexp_extract(searchdate, '^ *([0-9]{4}-[0-9]{2}-[0-9]{2})($|[T ])', 1) AS DATE
    ) END AS searchdate,
    CASE WHEN ltrim(flightdate) NOT LIKE '0000%' THEN TRY_CAST(
        regexp_extract(flightdate, '^ *([0-9]{4}-[0-9]{2}-[0-9]{2})($|[T ])', 1) AS DATE
    ) END AS flightdate,
    CASE WHEN segmentsdeparturetimeepochseconds BETWEEN -62135596800 AND 253402300799
        THEN CAST(make_timestamp(segmentsdeparturetimeepochseconds * 1000000) AS VARCHAR) END
        AS segmentsdeparturetimeepochseconds,
    CASE WHEN segmentsarrivaltimeepochseconds BETWEEN -62135596800 AND 253402300799
        THEN CAST(make_timestamp(segmentsarrivaltimeepochseconds * 1000000) AS VARCHAR) END
        AS segmentsarrivaltimeepochseconds
  )
  FROM ({{typed_fields}})
)
