-- Each daily fare joined to all later ones of its itinerary.
WITH daily AS (
    SELECT legid, flight_date, days_ahead, min(fare) AS fare
    FROM ({{quotes}}) WHERE legid <> '' AND fare > 0 AND days_ahead >= 0
    GROUP BY ALL
), outcomes AS (
    SELECT a.legid, a.flight_date, a.days_ahead, a.fare, min(b.fare) AS best_later,
        arg_min(b.fare, b.days_ahead) AS last_seen
    FROM daily a JOIN daily b
        ON b.legid = a.legid AND b.flight_date = a.flight_date AND b.days_ahead < a.days_ahead
    GROUP BY ALL
)
SELECT days_ahead, count(*) AS quote_count,
    count(*) FILTER (best_later < fare) / count(*) AS cheaper_later_share,
    avg(best_later / fare) AS avg_best_ratio, avg(last_seen / fare) AS avg_last_ratio
FROM outcomes
GROUP BY 1
