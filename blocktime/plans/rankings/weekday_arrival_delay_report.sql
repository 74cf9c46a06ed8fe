SELECT weekday, avg(arrdelay) AS avgdelay, row_number() OVER (ORDER BY avg(arrdelay), weekday) AS rk
FROM (SELECT *, upper(dayname(flightdate)) AS weekday FROM csv_flights)
WHERE cancelled = 0 AND diverted = 0 AND flightdate IS NOT NULL AND arrdelay IS NOT NULL
GROUP BY weekday
