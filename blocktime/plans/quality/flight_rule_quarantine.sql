SELECT record_id, 'missing_key' AS rule_name FROM flights
WHERE flightdate IS NULL OR uniquecarrier IS NULL OR flightnum IS NULL OR origin IS NULL OR dest IS NULL
UNION ALL SELECT record_id, 'bad_airport_code' FROM flights
WHERE NOT regexp_full_match(origin, '[A-Z]{3}') OR NOT regexp_full_match(dest, '[A-Z]{3}')
UNION ALL SELECT record_id, 'bad_flag' FROM flights
WHERE cancelled IS NULL OR diverted IS NULL OR cancelled NOT IN (0, 1) OR diverted NOT IN (0, 1)
   OR (cancelled = 1 AND diverted = 1)
UNION ALL SELECT record_id, 'bad_clock' FROM flights
WHERE deptime < 0 OR deptime > 2400 OR deptime % 100 > 59 OR arrtime < 0 OR arrtime > 2400 OR arrtime % 100 > 59
UNION ALL SELECT record_id, 'missing_delay' FROM flights
WHERE cancelled = 0 AND diverted = 0 AND (depdelay IS NULL OR arrdelay IS NULL)
UNION ALL SELECT record_id, 'cancelled_but_arrived' FROM flights
WHERE cancelled = 1 AND (arrtime IS NOT NULL OR arrdelay IS NOT NULL)
UNION ALL SELECT record_id, 'delay_mismatch' FROM flights
WHERE abs(depdelay - arrdelay) > 720
