-- Connections per airport.
SELECT airport, count(*) AS connection_count, avg(waited) AS avg_minutes,
    list(waited ORDER BY waited)[(count(*) + 1) // 2] AS median_minutes,
    count(*) FILTER (overnight) AS overnight_count
FROM ({{connections}})
GROUP BY 1
