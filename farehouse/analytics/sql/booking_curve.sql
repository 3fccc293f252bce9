-- Each fare over the mean of its itinerary.
WITH relative AS (
    SELECT *, fare / avg(fare) OVER (PARTITION BY legid) AS relative_price
    FROM ({{quotes}}) WHERE legid <> '' AND fare > 0 AND days_ahead >= 0
)
SELECT airline_code, days_ahead, count(*) AS flight_count, avg(fare) AS avg_price,
    avg(relative_price) AS avg_relative_price
FROM relative
GROUP BY 1, 2
