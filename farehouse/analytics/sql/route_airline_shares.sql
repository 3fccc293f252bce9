-- Shares of first carriers per route.
SELECT starting_airport, destination_airport, airline_code, count(*) AS flight_count,
    count(*) / sum(count(*)) OVER route AS route_share,
    rank() OVER (route ORDER BY count(*) DESC)::INTEGER AS share_rank, avg(fare) AS avg_price,
    sum(count(*) ^ 2) OVER route / (sum(count(*)) OVER route) ^ 2 AS concentration
FROM ({{quotes}})
WHERE has_route AND airline_code IS NOT NULL
GROUP BY 1, 2, 3
WINDOW route AS (PARTITION BY starting_airport, destination_airport)
