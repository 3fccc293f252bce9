-- Miles flown against the great-circle distance.
WITH routes AS (
    SELECT starting_airport, destination_airport, count(*) AS flight_count,
        avg(totaltraveldistance) AS avg_miles, sum(fare) / sum(totaltraveldistance) AS fare_per_mile
    FROM ({{quotes}}) WHERE has_route AND fare > 0 AND totaltraveldistance > 0
    GROUP BY 1, 2
)
SELECT routes.*,
    2 * 3959 * asin(sqrt(
        sin(radians(b.latitude - a.latitude) / 2) ^ 2
        + cos(radians(a.latitude)) * cos(radians(b.latitude))
            * sin(radians(b.longitude - a.longitude) / 2) ^ 2
    )) AS direct_miles,
    avg_miles / nullif(direct_miles, 0) AS detour_ratio
FROM routes
LEFT JOIN airports a ON a.airport_code = starting_airport
LEFT JOIN airports b ON b.airport_code = destination_airport
