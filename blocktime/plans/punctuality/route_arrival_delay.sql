WITH routes AS (
    SELECT origin, dest, count(*) AS n_flights, avg(arrdelay) AS avgdelay
    FROM flights
    WHERE cancelled = 0 AND diverted = 0 AND origin IS NOT NULL AND dest IS NOT NULL
    GROUP BY ALL
)
SELECT a.*, b.avgdelay AS return_avgdelay
FROM routes a LEFT JOIN routes b ON a.origin = b.dest AND a.dest = b.origin
