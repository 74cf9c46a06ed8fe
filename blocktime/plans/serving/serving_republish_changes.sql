SELECT origin, dest, uniquecarrier,
       avg(arrdelay) FILTER (flightdate < DATE '2024-01-01') AS old_avgdelay,
       avg(arrdelay) FILTER (flightdate >= DATE '2024-01-01') AS new_avgdelay,
       CASE WHEN old_avgdelay IS NULL THEN 'added' WHEN new_avgdelay IS NULL THEN 'removed'
            WHEN old_avgdelay = new_avgdelay THEN 'same' ELSE 'changed' END AS outcome
FROM flights
WHERE cancelled = 0 AND diverted = 0 AND flightdate IS NOT NULL AND arrdelay IS NOT NULL
  AND origin IS NOT NULL AND dest IS NOT NULL AND uniquecarrier IS NOT NULL
GROUP BY origin, dest, uniquecarrier
