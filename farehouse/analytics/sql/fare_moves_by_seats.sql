-- Daily quotes joined to those of the next day.
WITH daily AS (
    SELECT DISTINCT ON (legid, search_date) legid, search_date, fare, seatsremaining
    FROM ({{quotes}}) WHERE legid <> '' AND fare > 0
    ORDER BY fare, seatsremaining NULLS LAST
)
SELECT a.seatsremaining AS seats_remaining, count(*) AS move_count,
    count(*) FILTER (b.fare > a.fare) AS rise_count,
    count(*) FILTER (b.fare < a.fare) AS fall_count, avg(b.fare / a.fare) AS avg_ratio
FROM daily a JOIN daily b ON b.legid = a.legid AND b.search_date = a.search_date + 1
GROUP BY 1
