SELECT record_id, a.flightdate AS next_date, (a.flightdate - c.flightdate)::INTEGER AS wait_days,
       coalesce(a.n, 0) AS n_alternatives
FROM (
    SELECT * FROM flights WHERE cancelled = 1 AND flightdate IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL
) c
ASOF LEFT JOIN (
    SELECT origin, dest, flightdate, count(*) AS n FROM flights WHERE cancelled = 0 AND diverted = 0 GROUP BY ALL
) a ON c.origin = a.origin AND c.dest = a.dest AND c.flightdate <= a.flightdate
