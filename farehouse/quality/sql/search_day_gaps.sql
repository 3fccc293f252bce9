-- The days between neighbouring search days of a route.
WITH route_days AS (
    SELECT DISTINCT starting_airport, destination_airport, search_date
    FROM ({{quotes}}) WHERE has_route AND search_date IS NOT NULL
), days AS (
    SELECT DISTINCT search_date FROM route_days
), gaps AS (
    SELECT starting_airport, destination_airport, search_date + 1 AS gap_start,
        lead(search_date) OVER (
            PARTITION BY starting_airport, destination_airport ORDER BY search_date
        ) - 1 AS gap_end
    FROM route_days
)
SELECT *, (gap_end - gap_start + 1)::INTEGER AS gap_days,
    (gap_end - gap_start + 1
        - (SELECT count(*) FROM days WHERE search_date BETWEEN gap_start AND gap_end))::INTEGER
        AS outage_days
FROM gaps
WHERE gap_start <= gap_end
