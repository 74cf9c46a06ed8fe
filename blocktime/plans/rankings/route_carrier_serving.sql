SELECT origin, dest, uniquecarrier, avg(arrdelay) AS avgdelay,
       row_number() OVER (PARTITION BY origin, dest ORDER BY avg(arrdelay) NULLS FIRST, uniquecarrier NULLS FIRST) AS rk
FROM csv_flights
WHERE cancelled = 0 AND diverted = 0
  AND origin IN ('CMI', 'IND', 'DFW', 'LAX', 'JFK', 'ATL')
  AND dest IN ('ORD', 'CMH', 'IAH', 'SFO', 'LAX', 'PHX')
GROUP BY origin, dest, uniquecarrier
