-- Neighbouring carriers, each pair once per quote.
WITH quotes AS (
    SELECT row_number() OVER () AS quote_no, legid, totalfare,
        string_split(segmentsairlinecode, '||') AS codes
    FROM itinerary_history
), pairs AS (
    SELECT DISTINCT quote_no, legid, totalfare, unnest(codes) AS from_carrier,
        unnest(codes[2:]) AS to_carrier
    FROM quotes
)
SELECT from_carrier, to_carrier, count(*) AS flight_count, count(DISTINCT legid) AS itinerary_count,
    avg(totalfare) AS avg_price,
    count(*) / sum(count(*)) OVER (PARTITION BY from_carrier) AS partner_share
FROM pairs
WHERE from_carrier <> to_carrier AND from_carrier <> '' AND to_carrier <> ''
GROUP BY 1, 2
