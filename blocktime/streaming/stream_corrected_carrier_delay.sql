SELECT date_trunc('month', flightdate)::DATE AS month_start, uniquecarrier,
       count(*) AS n_flights, avg(arrdelay) AS avgdelay
FROM (
    SELECT * FROM flights
    WHERE flightdate IS NOT NULL AND uniquecarrier IS NOT NULL AND flightnum IS NOT NULL
      AND origin IS NOT NULL AND dest IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY flightdate, uniquecarrier, flightnum, origin, dest
                               ORDER BY received_at DESC, record_id DESC) = 1
)
WHERE cancelled = 0 AND diverted = 0 AND arrdelay IS NOT NULL
GROUP BY ALL
