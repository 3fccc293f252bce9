-- Chains extended ticket by ticket for as long as that makes one cheaper.
WITH RECURSIVE tickets AS (
    SELECT flight_month, starting_airport, destination_airport, min(fare) AS direct_fare
    FROM ({{quotes}})
    WHERE flight_date IS NOT NULL AND fare > 0 AND starting_airport <> destination_airport
      AND starting_airport IN (SELECT airport_code FROM airports)
      AND destination_airport IN (SELECT airport_code FROM airports)
    GROUP BY ALL
), chains (flight_month, starting_airport, destination_airport, chain_fare)
USING KEY (flight_month, starting_airport, destination_airport) AS (
    FROM tickets
    UNION ALL
    SELECT c.flight_month, c.starting_airport, t.destination_airport,
        min(c.chain_fare + t.direct_fare)
    FROM chains c
    JOIN tickets t ON t.flight_month = c.flight_month AND t.starting_airport = c.destination_airport
    LEFT JOIN recurring.chains known ON known.flight_month = c.flight_month
        AND known.starting_airport = c.starting_airport
        AND known.destination_airport = t.destination_airport
    WHERE c.starting_airport <> t.destination_airport
      AND c.chain_fare + t.direct_fare < coalesce(known.chain_fare, 'infinity'::DOUBLE)
    GROUP BY 1, 2, 3
)
SELECT * FROM chains LEFT JOIN tickets USING (flight_month, starting_airport, destination_airport)
