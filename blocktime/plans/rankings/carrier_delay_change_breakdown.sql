WITH arrived AS (
    SELECT uniquecarrier, origin, dest, year(flightdate)::INTEGER AS flight_year, arrdelay
    FROM flights
    WHERE cancelled = 0 AND diverted = 0 AND flightdate IS NOT NULL AND uniquecarrier IS NOT NULL
      AND origin IS NOT NULL AND dest IS NOT NULL AND arrdelay IS NOT NULL
), overall AS (
    SELECT uniquecarrier, flight_year, avg(arrdelay) AS mean FROM arrived GROUP BY ALL
), compared AS (
    SELECT a.uniquecarrier, a.flight_year, b.mean AS prev_avgdelay, a.mean AS avgdelay, (a.mean + b.mean) / 2 AS middle
    FROM overall a JOIN overall b ON a.uniquecarrier = b.uniquecarrier AND a.flight_year = b.flight_year + 1
), routes AS (
    SELECT uniquecarrier, flight_year, origin, dest, avg(arrdelay) AS mean,
           count(*) / sum(count(*)) OVER (PARTITION BY uniquecarrier, flight_year) AS part
    FROM arrived
    GROUP BY uniquecarrier, flight_year, origin, dest
)
SELECT uniquecarrier, flight_year, prev_avgdelay, avgdelay, avgdelay - prev_avgdelay AS change,
       coalesce(sum((a.part + b.part) / 2 * (a.mean - b.mean)), 0) AS from_punctuality,
       coalesce(sum((a.part - b.part) * ((a.mean + b.mean) / 2 - middle)), 0) AS from_route_mix,
       coalesce(sum(a.part * (a.mean - middle)) FILTER (b.part IS NULL), 0) AS from_new_routes,
       coalesce(sum(b.part * (middle - b.mean)) FILTER (a.part IS NULL), 0) AS from_dropped_routes
FROM routes a
FULL JOIN (SELECT * REPLACE (flight_year + 1 AS flight_year) FROM routes) b
    USING (uniquecarrier, flight_year, origin, dest)
JOIN compared USING (uniquecarrier, flight_year)
GROUP BY ALL
