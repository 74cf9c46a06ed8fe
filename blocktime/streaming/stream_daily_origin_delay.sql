SELECT origin, flightdate, count(*) FILTER (NOT late) AS n_flights, avg(depdelay) FILTER (NOT late) AS avgdelay,
       count(*) FILTER (late) AS n_late
FROM (SELECT *, epoch(received_at) >= epoch(flightdate + 8) AS late FROM flights)
WHERE cancelled = 0 AND flightdate IS NOT NULL AND origin IS NOT NULL AND depdelay IS NOT NULL
GROUP BY origin, flightdate
