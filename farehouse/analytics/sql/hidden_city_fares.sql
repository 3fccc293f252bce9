-- Connecting quotes below the lowest direct fare of their first flight.
WITH quotes AS (
    SELECT legid, search_date, fare, airline_code,
        string_split(segmentsdepartureairportcode, '||')[1] AS entry_airport,
        string_split(segmentsarrivalairportcode, '||')[1] AS exit_airport,
        string_split(segmentsdeparturetimeraw, '||')[1] AS leaves_at,
        len(string_split(segmentsarrivalairportcode, '||')) = 1 AS is_direct
    FROM ({{quotes}})
    WHERE fare > 0 AND search_date IS NOT NULL
), compared AS (
    SELECT *, min(fare) FILTER (is_direct) OVER (
        PARTITION BY search_date, airline_code, entry_airport, exit_airport, leaves_at
    ) AS direct_fare
    FROM quotes
    WHERE airline_code <> '' AND entry_airport <> '' AND exit_airport <> '' AND leaves_at <> ''
)
SELECT DISTINCT ON (legid, search_date)
    legid, search_date, exit_airport, fare AS through_fare, direct_fare
FROM compared
WHERE NOT is_direct AND legid <> '' AND fare < direct_fare
ORDER BY fare, direct_fare DESC, exit_airport
