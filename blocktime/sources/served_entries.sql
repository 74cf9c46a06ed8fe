-- The entries of the three served rankings for all airports, those with nulls included.
SELECT 'top10airlinesfromx' AS ranking, origin, NULL::VARCHAR AS dest, uniquecarrier AS entity,
       avg(depdelay) AS avgdelay
FROM flights WHERE cancelled = 0 GROUP BY origin, uniquecarrier
UNION ALL
SELECT 'top10airportsfromx', origin, NULL, dest, avg(depdelay)
FROM flights WHERE cancelled = 0 GROUP BY origin, dest
UNION ALL
SELECT 'top10airlinesbyxy', origin, dest, uniquecarrier, avg(arrdelay)
FROM flights WHERE cancelled = 0 AND diverted = 0 GROUP BY origin, dest, uniquecarrier
