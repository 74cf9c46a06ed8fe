WITH arrived AS (
    SELECT origin, dest, uniquecarrier, arrdelay,
           count(*) OVER entry AS n_flights, avg(arrdelay) OVER entry AS avgdelay,
           count(*) OVER route AS route_flights, avg(arrdelay) OVER route AS route_delay
    FROM flights
    WHERE cancelled = 0 AND diverted = 0 AND origin IS NOT NULL AND dest IS NOT NULL
      AND uniquecarrier IS NOT NULL AND arrdelay IS NOT NULL
    WINDOW entry AS (PARTITION BY origin, dest, uniquecarrier), route AS (PARTITION BY origin, dest)
), spread AS (
    SELECT count(DISTINCT (origin, dest, uniquecarrier)) AS n_entries, count(DISTINCT (origin, dest)) AS n_routes,
           coalesce(sum((arrdelay - avgdelay) ** 2) / nullif(count(*) - n_entries, 0), 0) AS of_flights,
           (sum((avgdelay - route_delay) ** 2) - of_flights * (n_entries - n_routes))
               / nullif(sum(1 - n_flights / route_flights), 0) AS of_carriers
    FROM arrived
), weighted AS (
    SELECT DISTINCT origin, dest, uniquecarrier, n_flights, avgdelay, route_delay,
           coalesce(n_flights / (n_flights + (SELECT of_flights / of_carriers FROM spread WHERE of_carriers > 0)), 0)
               AS credibility
    FROM arrived
)
SELECT origin, dest, uniquecarrier, n_flights, avgdelay, credibility,
       credibility * avgdelay + (1 - credibility) * route_delay AS expected_delay,
       row_number() OVER (PARTITION BY origin, dest ORDER BY round(expected_delay, 6), avgdelay, uniquecarrier) AS rk
FROM weighted
