-- Least squares by Cramer's rule on the covariances of miles (m), days (d), nonstop (s), fare (y).
WITH points AS (
    SELECT airline_code, totaltraveldistance::DOUBLE AS m, days_ahead::DOUBLE AS d,
        isnonstop::DOUBLE AS s, fare AS y
    FROM ({{quotes}})
    WHERE airline_code IS NOT NULL AND isnonstop IS NOT NULL AND days_ahead >= 0 AND fare > 0
      AND totaltraveldistance > 0
), moments AS (
    SELECT airline_code, count(*) AS flight_count,
        avg(m) AS mean_m, avg(d) AS mean_d, avg(s) AS mean_s, avg(y) AS mean_y,
        var_pop(m) AS mm, var_pop(d) AS dd, var_pop(s) AS ss, var_pop(y) AS yy,
        covar_pop(m, d) AS md, covar_pop(m, s) AS ms, covar_pop(d, s) AS ds,
        covar_pop(m, y) AS my, covar_pop(d, y) AS dy, covar_pop(s, y) AS sy
    FROM points GROUP BY 1 HAVING count(*) >= 30
), slopes AS (
    SELECT *,
        mm * (dd * ss - ds * ds) - md * (md * ss - ds * ms) + ms * (md * ds - dd * ms) AS volume,
        CASE WHEN volume > 1e-11 * mm * dd * ss AND yy > 0 THEN volume END AS det,
        (my * (dd * ss - ds * ds) - md * (dy * ss - ds * sy) + ms * (dy * ds - dd * sy))
            / det AS bm,
        (mm * (dy * ss - ds * sy) - my * (md * ss - ds * ms) + ms * (md * sy - dy * ms))
            / det AS bd,
        (mm * (dd * sy - dy * ds) - md * (md * sy - dy * ms) + my * (md * ds - dd * ms))
            / det AS bs
    FROM moments
)
SELECT airline_code, flight_count, mean_y - bm * mean_m - bd * mean_d - bs * mean_s AS intercept,
    bm AS per_mile, bd AS per_day_ahead, bs AS nonstop_extra,
    (bm * my + bd * dy + bs * sy) / yy AS r_squared
FROM slopes
