SELECT uniquecarrier, count(*) AS n_flights, avg(arrdelay) AS avgdelay,
       row_number() OVER (ORDER BY avg(arrdelay), uniquecarrier) AS rk
FROM flights
WHERE cancelled = 0 AND diverted = 0
  AND uniquecarrier IS NOT NULL AND arrdelay IS NOT NULL
GROUP BY uniquecarrier
QUALIFY rk <= 10
