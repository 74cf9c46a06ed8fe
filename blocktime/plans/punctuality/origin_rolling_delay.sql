SELECT DISTINCT origin, flightdate, count(*) OVER today AS n_flights, avg(depdelay) OVER today AS avgdelay,
       count(*) OVER four_weeks AS n_flights_28d, avg(depdelay) OVER four_weeks AS avgdelay_28d
FROM flights
WHERE cancelled = 0 AND flightdate IS NOT NULL AND origin IS NOT NULL AND depdelay IS NOT NULL
WINDOW today AS (PARTITION BY origin, flightdate),
       four_weeks AS (PARTITION BY origin ORDER BY flightdate RANGE BETWEEN INTERVAL 27 DAY PRECEDING AND CURRENT ROW)
