SELECT origin, uniquecarrier, avg(depdelay) AS avgdelay,
       row_number() OVER (PARTITION BY origin ORDER BY avg(depdelay) NULLS FIRST, uniquecarrier NULLS FIRST) AS rk
FROM csv_flights
WHERE cancelled = 0 AND origin IN ('CMI', 'BWI', 'MIA', 'LAX', 'IAH', 'SFO')
GROUP BY origin, uniquecarrier
