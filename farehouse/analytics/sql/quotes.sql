-- The history with the columns that reports share.
SELECT *, startingairport AS starting_airport, destinationairport AS destination_airport,
    totalfare::DOUBLE AS fare,
    nullif(string_split(segmentsairlinecode, '||')[1], '') AS airline_code,
    date_trunc('month', flight_date)::DATE AS flight_month,
    (flight_date - search_date)::INTEGER AS days_ahead,
    startingairport IS NOT NULL AND destinationairport IS NOT NULL AS has_route,
    has_route AND flight_date IS NOT NULL AND search_date IS NOT NULL AS has_search,
    CASE WHEN regexp_full_match(travelduration, 'P([0-9]{1,4}D)?(T([0-9]{1,4}H)?([0-9]{1,4}M)?)?')
          AND regexp_matches(travelduration, '[0-9]')
        THEN ('0' || regexp_extract(travelduration, '([0-9]{1,4})D', 1))::INTEGER * 1440
           + ('0' || regexp_extract(travelduration, '([0-9]{1,4})H', 1))::INTEGER * 60
           + ('0' || regexp_extract(travelduration, '([0-9]{1,4})M', 1))::INTEGER
    END AS travel_minutes
FROM itinerary_history
