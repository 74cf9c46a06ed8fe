SELECT year(flightdate)::INTEGER AS flight_year, origin, count(*) AS n_flights,
       count(*) FILTER (cancelled = 1) AS n_cancelled, avg(depdelay) FILTER (cancelled = 0) AS avgdelay
FROM csv_flights
WHERE flightdate IS NOT NULL AND origin IS NOT NULL
GROUP BY ALL
