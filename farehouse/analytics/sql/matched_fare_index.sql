-- Daily fares joined to those of the origin's previous search day.
WITH daily AS (
    SELECT starting_airport, legid, search_date, min(fare) AS fare,
        dense_rank() OVER (PARTITION BY starting_airport ORDER BY search_date) AS day_no
    FROM ({{quotes}})
    WHERE legid <> '' AND fare > 0 AND starting_airport IS NOT NULL AND search_date IS NOT NULL
    GROUP BY 1, 2, 3
), links AS (
    SELECT b.starting_airport, b.search_date, count(a.fare) AS matched_count,
        coalesce(geomean(b.fare / a.fare), 1) AS link_ratio
    FROM daily b LEFT JOIN daily a
        ON a.starting_airport = b.starting_airport AND a.legid = b.legid AND a.day_no = b.day_no - 1
    GROUP BY 1, 2
)
SELECT *,
    100 * product(link_ratio) OVER (PARTITION BY starting_airport ORDER BY search_date)
        AS index_value
FROM links
