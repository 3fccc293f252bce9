-- Each month against the one before, over all routes and over those that both have.
WITH routes AS (
    SELECT starting_airport, destination_airport, flight_month, count(*) AS n, avg(fare) AS mean
    FROM ({{quotes}}) WHERE has_route AND flight_date IS NOT NULL AND fare > 0
    GROUP BY ALL
), months AS (
    SELECT flight_month, sum(n * mean) / sum(n) AS mean FROM routes GROUP BY 1
), shared AS (
    SELECT later.flight_month, count(*) AS routes,
        sum(earlier.n * earlier.mean) / sum(earlier.n) AS earlier_mean,
        sum(earlier.n * later.mean) / sum(earlier.n) AS repriced_mean,
        sum(later.n * later.mean) / sum(later.n) AS later_mean
    FROM routes later JOIN routes earlier USING (starting_airport, destination_airport)
    WHERE later.flight_month = earlier.flight_month + INTERVAL 1 MONTH
    GROUP BY 1
)
SELECT later.flight_month, coalesce(shared.routes, 0) AS shared_routes,
    later.mean / earlier.mean AS total_ratio,
    coalesce(repriced_mean / earlier_mean, 1) AS price_ratio,
    coalesce(later_mean / repriced_mean, 1) AS mix_ratio,
    total_ratio / (price_ratio * mix_ratio) AS turnover_ratio
FROM months later
JOIN months earlier ON later.flight_month = earlier.flight_month + INTERVAL 1 MONTH
LEFT JOIN shared ON shared.flight_month = later.flight_month
