-- The archived lines, with whether each opens its file and whether it is a header.
SELECT *,
    line_no = min(line_no) OVER (PARTITION BY file_id) AS is_first,
    strlen(line_text) = length(line_text) AND string_split(lower(line_text), ',') = [
        'legid', 'searchdate', 'flightdate', 'startingairport', 'destinationairport',
        'farebasiscode', 'travelduration', 'elapseddays', 'isbasiceconomy', 'isrefundable',
        'isnonstop', 'basefare', 'totalfare', 'seatsremaining', 'totaltraveldistance',
        'segmentsdeparturetimeepochseconds', 'segmentsdeparturetimeraw',
        'segmentsarrivaltimeepochseconds', 'segmentsarrivaltimeraw', 'segmentsarrivalairportcode',
        'segmentsdepartureairportcode', 'segmentsairlinename', 'segmentsairlinecode',
        'segmentsequipmentdescription', 'segmentsdurationinseconds', 'segmentsdistance',
        'segmentscabincode'
    ] AS is_header
FROM itinerary_lines
