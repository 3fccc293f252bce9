-- Each typed field's text next to whether it could be read. The outer joins keep all fields in the
-- result even if the feed is empty.
WITH raw AS (FROM itinerary_feed),
cells AS (
    SELECT record_id, unnest([
        {field_name: 'searchdate',
         written: r.searchdate, ok: s.search_date IS NOT NULL},
        {field_name: 'flightdate',
         written: r.flightdate, ok: s.flight_date IS NOT NULL},
        {field_name: 'elapseddays',
         written: r.elapseddays, ok: t.elapseddays IS NOT NULL},
        {field_name: 'isbasiceconomy',
         written: r.isbasiceconomy, ok: t.isbasiceconomy IS NOT NULL},
        {field_name: 'isrefundable',
         written: r.isrefundable, ok: t.isrefundable IS NOT NULL},
        {field_name: 'isnonstop',
         written: r.isnonstop, ok: t.isnonstop IS NOT NULL},
        {field_name: 'basefare',
         written: r.basefare, ok: t.basefare IS NOT NULL},
        {field_name: 'totalfare',
         written: r.totalfare, ok: t.totalfare IS NOT NULL},
        {field_name: 'seatsremaining',
         written: r.seatsremaining, ok: t.seatsremaining IS NOT NULL},
        {field_name: 'totaltraveldistance',
         written: r.totaltraveldistance, ok: t.totaltraveldistance IS NOT NULL},
        {field_name: 'segmentsdeparturetimeepochseconds',
         written: r.segmentsdeparturetimeepochseconds,
         ok: t.segmentsdeparturetimeepochseconds IS NOT NULL},
        {field_name: 'segmentsarrivaltimeepochseconds',
         written: r.segmentsarrivaltimeepochseconds,
         ok: t.segmentsarrivaltimeepochseconds IS NOT NULL},
        {field_name: 'segmentsdurationinseconds',
         written: r.segmentsdurationinseconds, ok: t.segmentsdurationinseconds IS NOT NULL},
        {field_name: 'segmentsdistance',
         written: r.segmentsdistance, ok: t.segmentsdistance IS NOT NULL}
    ], recursive := true)
    FROM (VALUES (0)) LEFT JOIN raw r ON true
    LEFT JOIN ({{typed_fields}}) t USING (record_id)
    LEFT JOIN ({{silver_fields}}) s USING (record_id)
)
SELECT field_name,
    count(record_id) FILTER (coalesce(written, '') = '') AS missing_count,
    count(*) FILTER (ok) AS readable_count,
    count(*) FILTER (NOT ok AND contains(written, '||')) AS multi_segment_count,
    count(*) FILTER (NOT ok AND written <> '' AND NOT contains(written, '||')) AS malformed_count
FROM cells
GROUP BY ALL
