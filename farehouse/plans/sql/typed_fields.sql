-- The text fields of a relation called raw, read as their declared types.
SELECT * REPLACE (
    TRY_CAST(regexp_extract(elapseddays, '^ *([+-]?[0-9]+)([.][0-9]*)? *$', 1)
        AS INTEGER) AS elapseddays,
    CASE lower(isbasiceconomy) WHEN 'true' THEN true WHEN 'false' THEN false END
        AS isbasiceconomy,
    CASE lower(isrefundable) WHEN 'true' THEN true WHEN 'false' THEN false END
        AS isrefundable,
    CASE lower(isnonstop) WHEN 'true' THEN true WHEN 'false' THEN false END
        AS isnonstop,
    CASE WHEN basefare SIMILAR TO ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *'
        AND isfinite(TRY_CAST(basefare AS FLOAT)) THEN TRY_CAST(basefare AS FLOAT) END
        AS basefare,
    CASE WHEN totalfare SIMILAR TO ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *'
        AND isfinite(TRY_CAST(totalfare AS FLOAT)) THEN TRY_CAST(totalfare AS FLOAT) END
        AS totalfare,
    TRY_CAST(regexp_extract(seatsremaining, '^ *([+-]?[0-9]+)([.][0-9]*)? *$', 1)
        AS INTEGER) AS seatsremaining,
    TRY_CAST(regexp_extract(totaltraveldistance, '^ *([+-]?[0-9]+)([.][0-9]*)? *$', 1)
        AS INTEGER) AS totaltraveldistance,
    TRY_CAST(regexp_extract(segmentsdeparturetimeepochseconds, '^ *([+-]?[0-9]+)([.][0-9]*)? *$', 1)
        AS BIGINT) AS segmentsdeparturetimeepochseconds,
    TRY_CAST(regexp_extract(segmentsarrivaltimeepochseconds, '^ *([+-]?[0-9]+)([.][0-9]*)? *$', 1)
        AS BIGINT) AS segmentsarrivaltimeepochseconds,
    TRY_CAST(regexp_extract(segmentsdurationinseconds, '^ *([+-]?[0-9]+)([.][0-9]*)? *$', 1)
        AS INTEGER) AS segmentsdurationinseconds,
    TRY_CAST(regexp_extract(segmentsdistance, '^ *([+-]?[0-9]+)([.][0-9]*)? *$', 1)
        AS INTEGER) AS segmentsdistance
)
FROM raw
