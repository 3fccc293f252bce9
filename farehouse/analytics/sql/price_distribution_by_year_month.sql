-- Interpolated quartiles per calendar month.
SELECT flight_month, min(fare) AS min_price, quantile_cont(fare, 0.25) AS q1_price,
    quantile_cont(fare, 0.5) AS median_price, quantile_cont(fare, 0.75) AS q3_price,
    max(fare) AS max_price, avg(fare) AS avg_price, count(*) AS flight_count
FROM ({{quotes}})
GROUP BY 1
