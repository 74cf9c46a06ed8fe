WITH marked AS (
    SELECT *,
           flightdate IS NULL OR flightnum IS NULL OR dest IS NULL
               OR row_number() OVER (PARTITION BY flightdate, uniquecarrier, flightnum, origin, dest
                                     ORDER BY received_at DESC, record_id DESC) = 1 AS is_current
    FROM flights
)
SELECT origin, uniquecarrier, count(*) AS n_flights, avg(depdelay) AS avgdelay,
       row_number() OVER (PARTITION BY origin ORDER BY avgdelay, uniquecarrier) AS rk,
       nullif(count(*) FILTER (is_current), 0) AS current_n_flights,
       avg(depdelay) FILTER (is_current) AS current_avgdelay,
       CASE WHEN current_n_flights > 0
            THEN row_number() OVER (PARTITION BY origin ORDER BY current_avgdelay NULLS LAST, uniquecarrier)
       END AS current_rk,
       rk - current_rk AS places_gained
FROM marked
WHERE cancelled = 0 AND origin IS NOT NULL AND uniquecarrier IS NOT NULL AND depdelay IS NOT NULL
GROUP BY origin, uniquecarrier
