SELECT *, row_number() OVER (PARTITION BY origin ORDER BY avgdelay, sched_hour) AS rk
FROM (
    SELECT origin, (dep_minute // 60)::INTEGER AS sched_hour, count(*) AS n_flights, avg(depdelay) AS avgdelay,
           avg((depdelay >= 15)::INTEGER) AS late_share
    FROM timed_flights
    WHERE cancelled = 0 AND origin IS NOT NULL AND dep_minute IS NOT NULL
    GROUP BY ALL
)
