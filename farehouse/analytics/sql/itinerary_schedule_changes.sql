-- The undisputed value of each aspect per day, next to the one before it.
WITH stated AS (
    UNPIVOT (
        SELECT legid, search_date, segmentsdeparturetimeraw AS departure_times,
            segmentsarrivalairportcode AS stops, segmentsequipmentdescription AS aircraft
        FROM itinerary_history WHERE legid <> '' AND search_date IS NOT NULL
    ) ON departure_times, stops, aircraft INTO NAME aspect VALUE stated_value
)
SELECT legid, search_date, aspect,
    lag(min(stated_value)) OVER (PARTITION BY legid, aspect ORDER BY search_date) AS old_value,
    min(stated_value) AS new_value
FROM stated
WHERE stated_value <> ''
GROUP BY 1, 2, 3
HAVING count(DISTINCT stated_value) = 1
QUALIFY old_value <> new_value
