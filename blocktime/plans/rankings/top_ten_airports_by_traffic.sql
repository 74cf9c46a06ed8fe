SELECT airport, count(*) FILTER (departs) AS departures, count(*) FILTER (NOT departs) AS arrivals, count(*) AS total,
       row_number() OVER (ORDER BY count(*) DESC, airport) AS rk
FROM (SELECT origin AS airport, true AS departs FROM flights UNION ALL SELECT dest, false FROM flights)
WHERE airport IS NOT NULL
GROUP BY airport
QUALIFY rk <= 10
