-- Windows of one and of seven days over the quotes themselves.
SELECT DISTINCT ON (starting_airport, destination_airport, search_date)
    starting_airport, destination_airport, search_date,
    count(*) OVER one_day AS flight_count, avg(fare) OVER one_day AS avg_price,
    count(*) OVER seven_days AS week_count, avg(fare) OVER seven_days AS week_avg_price,
    min(fare) OVER seven_days AS week_min_price
FROM ({{quotes}})
WHERE has_route AND search_date IS NOT NULL AND fare > 0
WINDOW one_day AS (PARTITION BY starting_airport, destination_airport, search_date),
    seven_days AS (
        PARTITION BY starting_airport, destination_airport ORDER BY search_date
        RANGE INTERVAL 6 DAYS PRECEDING
    )
