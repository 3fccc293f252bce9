-- Each quote once per carrier in it; names by their number of segments.
WITH quotes AS (
    SELECT totalfare, string_split(segmentsairlinecode, '||') AS codes,
        string_split(segmentsairlinename, '||') AS names,
        list_distinct([c FOR c IN codes IF c <> '']) AS carriers
    FROM itinerary_history
), named AS (
    SELECT DISTINCT ON (airline_code) airline_code, airline_name
    FROM (SELECT unnest(codes) AS airline_code, unnest(names) AS airline_name FROM quotes)
    WHERE airline_name <> ''
    GROUP BY 1, 2 ORDER BY count(*) DESC, airline_name
)
SELECT airline_code, airline_name, count(*) AS flight_count,
    count(*) FILTER (len(carriers) = 1) AS sole_carrier_count, avg(totalfare) AS avg_price
FROM (SELECT *, unnest(carriers) AS airline_code FROM quotes)
LEFT JOIN named USING (airline_code)
GROUP BY 1, 2
