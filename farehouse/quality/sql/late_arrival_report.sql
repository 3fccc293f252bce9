-- Delays between search and landing, per UTC day of landing.
WITH records AS (
    SELECT make_timestamp(epoch_us(landed_at))::DATE AS landing_date, search_date,
        landing_date - search_date AS delay
    FROM ({{silver_feed}})
)
SELECT landing_date, count(*) AS record_count, count(*) FILTER (delay IS NULL) AS undated_count,
    count(*) FILTER (delay > 1) AS late_count, max(delay)::INTEGER AS max_delay_days,
    count(DISTINCT search_date) AS search_days
FROM records
GROUP BY 1
