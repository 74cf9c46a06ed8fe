SELECT uniquecarrier, avg(arrdelay) AS avgdelay,
       row_number() OVER (ORDER BY avg(arrdelay) NULLS FIRST, uniquecarrier NULLS FIRST) AS rk
FROM csv_flights
WHERE cancelled = 0 AND diverted = 0
GROUP BY uniquecarrier
