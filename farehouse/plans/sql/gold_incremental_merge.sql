-- One build of the airline table over history and feed together.
SELECT segmentsairlinecode AS airline_code, segmentsairlinename AS airline_name,
    avg(totalfare) AS avg_price, count(*) AS flight_count
FROM (FROM itinerary_history UNION ALL FROM ({{silver_build}}))
GROUP BY 1, 2
