SELECT grouping(origin, uniquecarrier, weekday)::INTEGER AS rolled_up, origin, uniquecarrier, weekday,
       count(*) AS n_flights, avg(arrdelay) AS avgdelay
FROM (SELECT *, upper(dayname(flightdate)) AS weekday FROM flights)
WHERE cancelled = 0 AND diverted = 0 AND arrdelay IS NOT NULL
GROUP BY CUBE (origin, uniquecarrier, weekday)
HAVING count(*) > 0
