-- Mean fare and quotes per unsplit airline text.
SELECT segmentsairlinecode AS airline_code, segmentsairlinename AS airline_name,
    avg(totalfare) AS avg_price, count(*) AS flight_count
FROM itinerary_history
GROUP BY 1, 2
