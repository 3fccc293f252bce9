-- Fares by first carrier, cabin and ticket conditions.
WITH products AS (
    SELECT *, list_distinct([c FOR c IN string_split(segmentscabincode, '||') IF c <> '']) AS cabins
    FROM ({{quotes}}) WHERE basefare > 0 AND totalfare >= basefare
)
SELECT airline_code, CASE WHEN len(cabins) > 1 THEN 'mixed' ELSE cabins[1] END AS cabin,
    isbasiceconomy, isrefundable, count(*) AS flight_count, avg(basefare) AS avg_base_fare,
    avg(fare) AS avg_price, sum(basefare) / sum(fare) AS base_share
FROM products
GROUP BY ALL
