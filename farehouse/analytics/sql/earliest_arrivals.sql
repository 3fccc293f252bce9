-- Every arrival that some journey can make, and the earliest of them.
WITH RECURSIVE home AS (
    SELECT startingairport AS origin FROM itinerary_feed WHERE startingairport <> ''
    GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
), flights AS MATERIALIZED (
    SELECT DISTINCT departure_airport, arrival_airport, departure_epoch, arrival_epoch
    FROM ({{itinerary_segments}})
    WHERE 0 < departure_epoch AND departure_epoch < arrival_epoch AND arrival_epoch < 4102444800
      AND arrival_airport <> (FROM home)
), journeys (start_day, airport, arrival_epoch) AS (
    SELECT departure_epoch // 86400, arrival_airport, arrival_epoch FROM flights
    WHERE departure_airport = (FROM home)
    UNION
    SELECT j.start_day, f.arrival_airport, f.arrival_epoch
    FROM journeys j JOIN flights f ON f.departure_airport = j.airport
        AND f.departure_epoch BETWEEN j.arrival_epoch + 2700 AND (j.start_day + 3) * 86400
)
SELECT (FROM home) AS origin, DATE '1970-01-01' + start_day::INTEGER AS start_date, airport,
    min(arrival_epoch) AS arrival_epoch
FROM journeys
WHERE arrival_epoch <= (start_day + 3) * 86400
GROUP BY 2, 3
