-- The timetable summed per carrier and aircraft.
SELECT airline_code, equipment, count(*) AS flight_count,
    count(DISTINCT (departure_airport, arrival_airport)) AS airport_pair_count,
    sum(seconds) / 3600 AS block_hours, avg(seconds) / 60 AS avg_minutes,
    count(*) / sum(count(*)) OVER (PARTITION BY airline_code) AS fleet_share
FROM (
    SELECT *, CASE WHEN arrival_epoch::HUGEINT - departure_epoch BETWEEN 1 AND 86400
        THEN arrival_epoch - departure_epoch END AS seconds
    FROM ({{flight_timetable}})
)
GROUP BY airline_code, equipment
