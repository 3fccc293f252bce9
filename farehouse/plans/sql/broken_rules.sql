-- The silver rows of a relation called raw, each with the first rule that it breaks.
SELECT *,
    CASE
        WHEN coalesce(legid, '') = '' THEN 'missing_id'
        WHEN search_date IS NULL OR flight_date IS NULL OR flight_date < search_date THEN 'bad_date'
        WHEN NOT regexp_full_match(coalesce(startingairport, ''), '[A-Z]{3}')
          OR NOT regexp_full_match(coalesce(destinationairport, ''), '[A-Z]{3}')
          OR startingairport = destinationairport THEN 'bad_route'
        WHEN totalfare IS NULL OR totalfare <= 0 OR totalfare < basefare THEN 'bad_fare'
    END AS broken_rule
FROM ({{silver_fields}})
