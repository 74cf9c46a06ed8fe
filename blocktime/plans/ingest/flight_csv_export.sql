SELECT record_id, array_to_string(
    [coalesce(flightdate::VARCHAR, '')]
    || [if(regexp_matches(t, '[,"\r\n]|^[\t-\r\x85\p{Z}]'), '"' || replace(t, '"', '""') || '"', coalesce(t, ''))
        FOR t IN [uniquecarrier, flightnum, origin, dest]]
    || [coalesce(t, '') FOR t IN [deptime::VARCHAR, depdelay::DECIMAL(38, 2)::VARCHAR,
                                  arrtime::VARCHAR, arrdelay::DECIMAL(38, 2)::VARCHAR,
                                  cancelled::DECIMAL(38, 2)::VARCHAR, diverted::DECIMAL(38, 2)::VARCHAR]],
    ',') AS line_text
FROM flights
