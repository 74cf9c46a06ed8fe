WITH daily AS (
    SELECT origin, flightdate, avg(depdelay) AS delay
    FROM flights
    WHERE cancelled = 0 AND flightdate IS NOT NULL AND origin IS NOT NULL AND depdelay IS NOT NULL
    GROUP BY ALL
), shifted AS (
    SELECT origin, delay, lag_days, flightdate - lag_days AS flightdate FROM daily, (VALUES (0), (1)) AS lags(lag_days)
)
SELECT a.origin AS airport, b.origin AS other_airport, lag_days, count(*) AS n_days,
       CASE WHEN min(a.delay) < max(a.delay) AND min(b.delay) < max(b.delay) THEN corr(a.delay, b.delay) END
           AS correlation
FROM daily AS a JOIN shifted AS b ON a.flightdate = b.flightdate AND a.origin <> b.origin
GROUP BY a.origin, b.origin, lag_days
HAVING count(*) >= 30
