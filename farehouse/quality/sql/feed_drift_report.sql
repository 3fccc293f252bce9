-- The population stability index of each trait, over its pooled levels, less what chance gives.
WITH sides AS (
    SELECT true AS is_stored, * FROM itinerary_history
    UNION ALL SELECT false, * FROM ({{silver_build}})
), levels AS (
    SELECT is_stored, trait, level
    FROM sides, LATERAL (VALUES
        ('origin', startingairport),
        ('destination', destinationairport),
        ('carrier', nullif(string_split(segmentsairlinecode, '||')[1], '')),
        ('cabin', nullif(string_split(segmentscabincode, '||')[1], '')),
        ('segments',
            coalesce(len(string_split(nullif(segmentsdepartureairportcode, ''), '||')), 0)::TEXT),
        ('basic_economy', isbasiceconomy::TEXT),
        ('refundable', isrefundable::TEXT)
    ) AS texts (trait, level)
    UNION ALL
    SELECT is_stored, trait,
        (CASE WHEN value < 0 THEN -1 WHEN value >= 0 THEN least(floor(value / width), bands) END)
            ::INTEGER::TEXT
    FROM sides, LATERAL (VALUES
        ('seats', seatsremaining::DOUBLE, 1, 10),
        ('days_ahead', flight_date - search_date, 7, 9),
        ('distance', totaltraveldistance, 250, 16),
        ('fare', totalfare, 100, 20)
    ) AS numbers (trait, value, width, bands)
), draws AS (
    SELECT min(itineraries) AS fewest, sum(1 / itineraries) AS noise
    FROM (SELECT count(DISTINCT [legid]) AS itineraries FROM sides GROUP BY is_stored)
), counts AS (
    SELECT trait, level, count(*) FILTER (is_stored) AS stored,
        count(*) FILTER (NOT is_stored) AS delivered,
        stored / nullif(sum(stored) OVER (PARTITION BY trait), 0) AS stored_share,
        delivered / nullif(sum(delivered) OVER (PARTITION BY trait), 0) AS delivered_share
    FROM levels GROUP BY trait, level
), pools AS (
    SELECT trait,
        (sum(stored) + 0.5) / sum(sum(stored) + 0.5) OVER (PARTITION BY trait) AS p,
        (sum(delivered) + 0.5) / sum(sum(delivered) + 0.5) OVER (PARTITION BY trait) AS q
    FROM counts, draws
    GROUP BY trait, CASE WHEN (stored_share + delivered_share) / 2 * fewest >= 20 THEN [level] END
), indexes AS (
    SELECT trait, greatest(sum((q - p) * ln(q / p)) - (count(*) - 1) * any_value(noise), 0) AS excess
    FROM pools, draws GROUP BY trait
)
SELECT trait, count(*) FILTER (stored = 0) AS new_levels,
    count(*) FILTER (delivered = 0) AS lost_levels,
    sum(if(level IS NULL, stored, 0)) / nullif(sum(stored), 0) AS stored_null_share,
    sum(if(level IS NULL, delivered, 0)) / nullif(sum(delivered), 0) AS delivered_null_share,
    CASE WHEN sum(stored) > 0 AND sum(delivered) > 0 THEN any_value(excess) END AS stability_index,
    CASE WHEN stability_index < 0.1 THEN 'stable' WHEN stability_index < 0.25 THEN 'shifted'
        WHEN stability_index >= 0.25 THEN 'changed' END AS verdict
FROM counts JOIN indexes USING (trait)
GROUP BY trait
