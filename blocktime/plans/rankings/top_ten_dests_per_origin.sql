SELECT origin, dest, count(*) AS n_flights, avg(depdelay) AS avgdelay,
       row_number() OVER (PARTITION BY origin ORDER BY avg(depdelay), dest) AS rk
FROM flights
WHERE cancelled = 0
  AND origin IS NOT NULL AND dest IS NOT NULL AND depdelay IS NOT NULL
GROUP BY origin, dest
QUALIFY rk <= 10
