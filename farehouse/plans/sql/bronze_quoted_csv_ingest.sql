-- The well-formed quoted lines, cut into text fields.
WITH tokens AS (
    SELECT regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1) AS tokens
    FROM ({{marked_lines}})
    WHERE NOT is_header
      AND regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",][^,]*|),){27}')
), unquoted AS (
    SELECT [
        nullif(nullif(CASE WHEN t LIKE '"%' THEN replace(t[2:-2], '""', '"') ELSE t END, ''), '\N')
        FOR t IN tokens
    ] AS fields
    FROM tokens
)
SELECT
    fields[1] AS legid,
    fields[2] AS searchdate,
    fields[3] AS flightdate,
    fields[4] AS startingairport,
    fields[5] AS destinationairport,
    fields[6] AS farebasiscode,
    fields[7] AS travelduration,
    fields[8] AS elapseddays,
    fields[9] AS isbasiceconomy,
    fields[10] AS isrefundable,
    fields[11] AS isnonstop,
    fields[12] AS basefare,
    fields[13] AS totalfare,
    fields[14] AS seatsremaining,
    fields[15] AS totaltraveldistance,
    fields[16] AS segmentsdeparturetimeepochseconds,
    fields[17] AS segmentsdeparturetimeraw,
    fields[18] AS segmentsarrivaltimeepochseconds,
    fields[19] AS segmentsarrivaltimeraw,
    fields[20] AS segmentsarrivalairportcode,
    fields[21] AS segmentsdepartureairportcode,
    fields[22] AS segmentsairlinename,
    fields[23] AS segmentsairlinecode,
    fields[24] AS segmentsequipmentdescription,
    fields[25] AS segmentsdurationinseconds,
    fields[26] AS segmentsdistance,
    fields[27] AS segmentscabincode
FROM unquoted
