-- The airline table of the whole feed.
SELECT segmentsairlinecode AS airline_code, segmentsairlinename AS airline_name,
    avg(totalfare) AS avg_price, count(*) AS flight_count
FROM ({{silver_feed}})
GROUP BY 1, 2
