SELECT airport, count(*) FILTER (departs) AS departures, count(*) FILTER (NOT departs) AS arrivals, count(*) AS total
FROM (SELECT origin AS airport, true AS departs FROM csv_flights UNION ALL SELECT dest, false FROM csv_flights)
WHERE airport IS NOT NULL
GROUP BY airport
