-- Weekly figures over the records that landed within nine days of their week's start.
WITH records AS (
    SELECT *, date_trunc('week', search_date)::DATE AS week_start,
        epoch_us(landed_at) < epoch_us(week_start + 9) AS on_time
    FROM ({{silver_feed}})
    WHERE search_date IS NOT NULL AND startingairport IS NOT NULL AND destinationairport IS NOT NULL
)
SELECT startingairport AS starting_airport, destinationairport AS destination_airport, week_start,
    count(*) FILTER (on_time) AS flight_count, count(*) FILTER (NOT on_time) AS late_count,
    min(totalfare::DOUBLE) FILTER (on_time) AS min_price,
    avg(totalfare) FILTER (on_time) AS avg_price
FROM records
GROUP BY 1, 2, 3
