-- Each change of planes in the history, with its length in minutes.
WITH stops AS (
    SELECT unnest(string_split(segmentsarrivalairportcode, '||')) AS airport,
        unnest(string_split(segmentsdepartureairportcode, '||')[2:]) AS onward_airport,
        unnest(string_split(segmentsarrivaltimeraw, '||')) AS lands,
        unnest(string_split(segmentsdeparturetimeraw, '||')[2:]) AS leaves
    FROM itinerary_history
)
SELECT airport, lands[:10] <> leaves[:10] AS overnight,
    (epoch_ms(try_strptime(leaves, '%Y-%m-%dT%H:%M:%S.%g%z'))
        - epoch_ms(try_strptime(lands, '%Y-%m-%dT%H:%M:%S.%g%z'))) / 60000 AS waited
FROM stops
WHERE airport = onward_airport AND airport <> '' AND waited >= 0
  AND regexp_full_match(lands, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}[+-]\d\d:\d\d')
  AND regexp_full_match(leaves, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}[+-]\d\d:\d\d')
