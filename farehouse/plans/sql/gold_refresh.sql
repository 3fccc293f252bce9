-- The columns and sizes of the three gold tables.
SELECT 'gold_avg_price_by_airline' AS table_name,
    'airline_code,airline_name,avg_price,flight_count' AS column_names,
    count(*) AS row_count, coalesce(sum(flight_count), 0)::BIGINT AS quote_total
FROM ({{gold_avg_price_by_airline}})
UNION ALL
SELECT 'gold_frequent_routes', 'starting_airport,destination_airport,frequency',
    count(*), coalesce(sum(frequency), 0)::BIGINT
FROM ({{gold_frequent_routes}})
UNION ALL
SELECT 'gold_price_distribution_by_month',
    'month,min_price,max_price,avg_price,median_price,flight_count',
    count(DISTINCT coalesce(month(flight_date), 0)), count(*)
FROM itinerary_history
