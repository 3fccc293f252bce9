-- For each flight, the flights that leave its airport within an hour from its own departure.
WITH hours AS (
    SELECT departure_airport AS airport, departure_epoch,
        count(*) OVER (
            PARTITION BY departure_airport ORDER BY departure_epoch
            RANGE BETWEEN CURRENT ROW AND 3599 FOLLOWING
        ) AS departures
    FROM ({{flight_timetable}}) WHERE departure_epoch > 0 AND departure_epoch < 4102444800
)
SELECT airport, make_timestamp(departure_epoch * 1000000)::DATE AS utc_date,
    count(*) AS departure_count, max(departures) AS peak_count,
    first(departure_epoch ORDER BY departures DESC, departure_epoch) AS peak_epoch
FROM hours
GROUP BY 1, 2
