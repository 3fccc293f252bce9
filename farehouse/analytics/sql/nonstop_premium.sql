-- The lowest nonstop and connecting fares of each search.
WITH searches AS (
    SELECT starting_airport, destination_airport, flight_date, search_date,
        min(fare) FILTER (isnonstop) AS nonstop, min(fare) FILTER (NOT isnonstop) AS connecting
    FROM ({{quotes}}) WHERE has_search AND fare > 0
    GROUP BY ALL HAVING count(DISTINCT isnonstop) = 2
)
SELECT starting_airport, destination_airport, count(*) AS search_count,
    avg(nonstop / connecting) AS avg_ratio,
    count(*) FILTER (nonstop < connecting) AS nonstop_cheaper_count
FROM searches
GROUP BY 1, 2
