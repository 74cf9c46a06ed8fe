WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY flight_year, origin ORDER BY avgdelay, uniquecarrier) AS rk
    FROM (
        SELECT year(flightdate)::INTEGER AS flight_year, origin, uniquecarrier, avg(depdelay) AS avgdelay
        FROM flights
        WHERE cancelled = 0 AND flightdate IS NOT NULL AND origin IS NOT NULL
          AND uniquecarrier IS NOT NULL AND depdelay IS NOT NULL
        GROUP BY ALL
    )
)
SELECT a.*, b.avgdelay AS prev_avgdelay, b.rk - a.rk AS places_gained
FROM ranked a
LEFT JOIN ranked b ON a.origin = b.origin AND a.uniquecarrier = b.uniquecarrier AND a.flight_year = b.flight_year + 1
