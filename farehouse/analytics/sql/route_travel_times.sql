-- Trip lengths per route.
SELECT starting_airport, destination_airport, count(*) AS flight_count,
    count(*) - count(travel_minutes) AS unreadable_count, min(travel_minutes) AS min_minutes,
    avg(travel_minutes) AS avg_minutes,
    list(travel_minutes ORDER BY travel_minutes NULLS LAST)[(9 * count(travel_minutes) + 9) // 10]
        AS p90_minutes
FROM ({{quotes}})
WHERE has_route
GROUP BY 1, 2
