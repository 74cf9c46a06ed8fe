SELECT flightdate, uniquecarrier, flightnum, origin, dest, deptime, depdelay, arrtime, arrdelay, cancelled, diverted,
       record_id, received_at
FROM flights
WHERE flightdate IS NOT NULL AND uniquecarrier IS NOT NULL AND flightnum IS NOT NULL
  AND origin IS NOT NULL AND dest IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY flightdate, uniquecarrier, flightnum, origin, dest
                           ORDER BY received_at DESC, record_id DESC) = 1
