-- Runs of equal daily fares, and for each length of run all the runs that reached it.
WITH daily AS (
    SELECT legid, flight_date, days_ahead, min(fare) AS fare
    FROM ({{quotes}}) WHERE legid <> '' AND fare > 0 AND days_ahead >= 0
    GROUP BY ALL
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY legid, flight_date ORDER BY days_ahead)
        - row_number() OVER (PARTITION BY legid, flight_date, fare ORDER BY days_ahead) AS run
    FROM daily
), runs AS (
    SELECT max(days_ahead) AS first_seen, min(days_ahead) AS last_seen,
        lag(max(days_ahead)) OVER (PARTITION BY legid, flight_date ORDER BY max(days_ahead))
            AS replaced
    FROM numbered GROUP BY legid, flight_date, fare, run
), lives AS (
    SELECT first_seen // 7 AS weeks_ahead, first_seen - coalesce(replaced, last_seen) AS age_days,
        replaced IS NOT NULL AS changed
    FROM runs
), steps AS (
    SELECT a.weeks_ahead, a.age_days, count(*) AS watched_count,
        count(*) FILTER (b.changed AND b.age_days = a.age_days) AS changed_count
    FROM (SELECT DISTINCT weeks_ahead, age_days FROM lives WHERE age_days > 0) a
    JOIN lives b ON b.weeks_ahead = a.weeks_ahead AND b.age_days >= a.age_days
    GROUP BY ALL
)
SELECT *, product(1 - changed_count / watched_count)
    OVER (PARTITION BY weeks_ahead ORDER BY age_days) AS unchanged_share
FROM steps
