SELECT date_trunc('month', flightdate)::DATE AS month_start, uniquecarrier, carrier_name, count(*) AS n_flights,
       count(*) FILTER (cancelled = 1) AS n_cancelled, count(*) FILTER (cancelled = 0 AND diverted = 1) AS n_diverted,
       count(arrdelay) FILTER (cancelled = 0 AND diverted = 0) AS n_measured,
       avg(arrdelay) FILTER (cancelled = 0 AND diverted = 0) AS avgdelay,
       avg((arrdelay < 15)::INTEGER) FILTER (cancelled = 0 AND diverted = 0) AS on_time_share
FROM flights LEFT JOIN carriers ON uniquecarrier = carrier_code
WHERE flightdate IS NOT NULL AND uniquecarrier IS NOT NULL
GROUP BY ALL
