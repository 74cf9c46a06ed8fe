WITH legs AS (
    SELECT * FROM timed_flights
    WHERE cancelled = 0 AND diverted = 0 AND origin IS NOT NULL AND dest IS NOT NULL
      AND actual_dep IS NOT NULL AND actual_arr IS NOT NULL
)
SELECT a.dest AS hub, a.uniquecarrier, count(*) AS n_connections,
       count(*) FILTER (b.actual_dep < a.actual_arr + INTERVAL 30 MINUTE) AS n_missed,
       n_missed / n_connections AS missed_share
FROM legs a JOIN legs b ON a.dest = b.origin AND a.uniquecarrier = b.uniquecarrier
    AND b.sched_dep BETWEEN a.sched_arr + INTERVAL 45 MINUTE AND a.sched_arr + INTERVAL 180 MINUTE
GROUP BY a.dest, a.uniquecarrier
