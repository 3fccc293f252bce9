-- Quotes more than three spreads outside the quartiles of their route.
WITH quotes AS (FROM ({{quotes}}) WHERE has_route AND fare IS NOT NULL),
quartiles AS (
    SELECT starting_airport, destination_airport,
        list(fare ORDER BY fare)[(count(*) + 3) // 4] AS q1_price,
        list(fare ORDER BY fare)[(3 * count(*) + 3) // 4] AS q3_price
    FROM quotes GROUP BY 1, 2 HAVING count(*) >= 20
)
SELECT starting_airport, destination_airport, legid, search_date, fare, q1_price, q3_price,
    CASE WHEN fare < q1_price THEN 'low' ELSE 'high' END AS side
FROM quotes JOIN quartiles USING (starting_airport, destination_airport)
WHERE greatest(q1_price - fare, fare - q3_price) > 3 * (q3_price - q1_price)
