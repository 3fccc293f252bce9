-- Every row without a distance, measured flight by flight.
WITH history AS (
    SELECT row_number() OVER () AS row_no, legid, search_date, totaltraveldistance,
        segmentsdistance,
        string_split(nullif(segmentsdepartureairportcode, ''), '||') AS starts,
        string_split(nullif(segmentsarrivalairportcode, ''), '||') AS ends
    FROM itinerary_history
), lacking AS MATERIALIZED (
    FROM history WHERE coalesce(totaltraveldistance, 0) <= 0
), quoted AS (
    SELECT least(starts[1], ends[1]) AS low, greatest(starts[1], ends[1]) AS high,
        list_sort(list(segmentsdistance))[(count(*) + 1) // 2] AS quoted_miles
    FROM history WHERE len(starts) = 1 AND len(ends) = 1 AND segmentsdistance > 0
    GROUP BY 1, 2
), flights AS (
    SELECT row_no, quoted_miles, coalesce(quoted_miles, 2 * 3959 * asin(sqrt(
        sin(radians(b.latitude - a.latitude) / 2) ^ 2
        + cos(radians(a.latitude)) * cos(radians(b.latitude))
            * sin(radians(b.longitude - a.longitude) / 2) ^ 2
    ))) AS miles, coalesce(leaves <> '' AND lands <> '', false) AS has_ends
    FROM (SELECT row_no, unnest(starts) AS leaves, unnest(ends) AS lands FROM lacking)
    LEFT JOIN quoted ON low = least(leaves, lands) AND high = greatest(leaves, lands)
    LEFT JOIN airports a ON a.airport_code = leaves
    LEFT JOIN airports b ON b.airport_code = lands
), measured AS (
    SELECT row_no, sum(miles) AS filled_miles,
        if(count(quoted_miles) = count(*), 'quotes', 'coordinates') AS basis
    FROM flights GROUP BY 1 HAVING bool_and(has_ends AND miles IS NOT NULL)
)
SELECT legid, search_date, filled_miles, coalesce(basis, 'unknown') AS basis
FROM lacking LEFT JOIN measured USING (row_no)
