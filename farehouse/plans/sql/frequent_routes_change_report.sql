-- Ranks of all routes before and after the feed, cut at 100.
WITH counts AS (
    SELECT startingairport AS starting_airport, destinationairport AS destination_airport,
        count(*) FILTER (is_old) AS old_frequency, count(*) AS new_frequency
    FROM (
        SELECT startingairport, destinationairport, true AS is_old FROM itinerary_history
        UNION ALL
        SELECT startingairport, destinationairport, false FROM itinerary_feed
    )
    GROUP BY 1, 2
), ranked AS (
    SELECT *,
        row_number() OVER (ORDER BY old_frequency DESC, starting_airport NULLS FIRST,
            destination_airport NULLS FIRST)::INTEGER AS old_no,
        row_number() OVER (ORDER BY new_frequency DESC, starting_airport NULLS FIRST,
            destination_airport NULLS FIRST)::INTEGER AS new_no
    FROM counts
)
SELECT starting_airport, destination_airport, old_frequency, new_frequency,
    CASE WHEN old_no <= 100 AND old_frequency > 0 THEN old_no END AS old_rank,
    CASE WHEN new_no <= 100 THEN new_no END AS new_rank,
    CASE WHEN old_rank IS NULL THEN 'entered' WHEN new_rank IS NULL THEN 'left' ELSE 'stayed' END
        AS movement
FROM ranked
WHERE old_rank IS NOT NULL OR new_rank IS NOT NULL
