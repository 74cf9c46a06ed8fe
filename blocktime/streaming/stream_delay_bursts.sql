WITH events AS (
    SELECT origin, actual_dep, depdelay,
           (actual_dep < lag(actual_dep) OVER (PARTITION BY origin ORDER BY actual_dep) + INTERVAL 60 MINUTE)
               IS NOT TRUE AS opens
    FROM timed_flights
    WHERE cancelled = 0 AND depdelay >= 15 AND origin IS NOT NULL AND actual_dep IS NOT NULL
)
SELECT origin, min(actual_dep) AS first_departure, max(actual_dep) AS last_departure, count(*) AS n_flights,
       avg(depdelay) AS avgdelay
FROM (SELECT *, count_if(opens) OVER (PARTITION BY origin ORDER BY actual_dep) AS burst FROM events)
GROUP BY origin, burst
HAVING count(*) >= 2
