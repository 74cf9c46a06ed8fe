WITH days AS (
    SELECT origin, flightdate, count(*) AS n, count(*) FILTER (cancelled = 1 OR depdelay >= 15) AS bad
    FROM flights
    WHERE flightdate IS NOT NULL AND origin IS NOT NULL
    GROUP BY ALL
    HAVING n >= 3 AND bad >= n / 2
)
SELECT origin, min(flightdate) AS first_day, max(flightdate) AS last_day, count(*)::INTEGER AS n_days,
       sum(n)::BIGINT AS n_flights, sum(bad)::BIGINT AS n_bad
FROM (SELECT *, flightdate - (row_number() OVER (PARTITION BY origin ORDER BY flightdate))::INTEGER AS run FROM days)
GROUP BY origin, run
