SELECT o.state_code AS origin_state, d.state_code AS dest_state, count(*) AS n_flights,
       count(*) FILTER (cancelled = 1) AS n_cancelled, avg(arrdelay) FILTER (cancelled = 0 AND diverted = 0) AS avgdelay
FROM flights LEFT JOIN airports o ON origin = o.airport_code LEFT JOIN airports d ON dest = d.airport_code
GROUP BY ALL
