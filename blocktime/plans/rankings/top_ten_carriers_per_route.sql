SELECT origin, dest, uniquecarrier, count(*) AS n_flights, avg(arrdelay) AS avgdelay,
       row_number() OVER (PARTITION BY origin, dest ORDER BY avg(arrdelay), uniquecarrier) AS rk
FROM flights
WHERE cancelled = 0 AND diverted = 0
  AND origin IS NOT NULL AND dest IS NOT NULL AND uniquecarrier IS NOT NULL AND arrdelay IS NOT NULL
GROUP BY origin, dest, uniquecarrier
QUALIFY rk <= 10
