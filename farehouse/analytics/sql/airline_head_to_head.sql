-- The lowest fares of every two carriers that offer the same search.
WITH quotes AS (
    SELECT *,
        list_distinct([c FOR c IN string_split(segmentsairlinecode, '||') IF c <> '']) AS carriers
    FROM ({{quotes}}) WHERE has_search AND fare > 0
), lowest AS (
    SELECT starting_airport, destination_airport, flight_date, search_date,
        carriers[1] AS carrier, min(fare) AS fare
    FROM quotes WHERE len(carriers) = 1
    GROUP BY ALL
)
SELECT a.carrier AS carrier_a, b.carrier AS carrier_b, count(*) AS search_count,
    count(DISTINCT (starting_airport, destination_airport)) AS route_count,
    count(*) FILTER (a.fare < b.fare) AS a_cheaper_count,
    count(*) FILTER (b.fare < a.fare) AS b_cheaper_count,
    exp(avg(ln(a.fare / b.fare))) AS fare_ratio
FROM lowest a JOIN lowest b USING (starting_airport, destination_airport, flight_date, search_date)
WHERE a.carrier < b.carrier
GROUP BY 1, 2
