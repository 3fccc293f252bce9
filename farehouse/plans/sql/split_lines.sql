-- The archived lines cut at every comma.
SELECT file_id, is_first, is_header,
    nullif(fields[1], '\N') AS legid,
    nullif(fields[2], '\N') AS searchdate,
    nullif(fields[3], '\N') AS flightdate,
    nullif(fields[4], '\N') AS startingairport,
    nullif(fields[5], '\N') AS destinationairport,
    nullif(fields[6], '\N') AS farebasiscode,
    nullif(fields[7], '\N') AS travelduration,
    nullif(fields[8], '\N') AS elapseddays,
    nullif(fields[9], '\N') AS isbasiceconomy,
    nullif(fields[10], '\N') AS isrefundable,
    nullif(fields[11], '\N') AS isnonstop,
    nullif(fields[12], '\N') AS basefare,
    nullif(fields[13], '\N') AS totalfare,
    nullif(fields[14], '\N') AS seatsremaining,
    nullif(fields[15], '\N') AS totaltraveldistance,
    nullif(fields[16], '\N') AS segmentsdeparturetimeepochseconds,
    nullif(fields[17], '\N') AS segmentsdeparturetimeraw,
    nullif(fields[18], '\N') AS segmentsarrivaltimeepochseconds,
    nullif(fields[19], '\N') AS segmentsarrivaltimeraw,
    nullif(fields[20], '\N') AS segmentsarrivalairportcode,
    nullif(fields[21], '\N') AS segmentsdepartureairportcode,
    nullif(fields[22], '\N') AS segmentsairlinename,
    nullif(fields[23], '\N') AS segmentsairlinecode,
    nullif(fields[24], '\N') AS segmentsequipmentdescription,
    nullif(fields[25], '\N') AS segmentsdurationinseconds,
    nullif(fields[26], '\N') AS segmentsdistance,
    nullif(fields[27], '\N') AS segmentscabincode
FROM (SELECT *, string_split(line_text, ',') AS fields FROM ({{marked_lines}}))
