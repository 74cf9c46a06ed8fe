SELECT uniquecarrier, count(*) AS n_links, count(*) FILTER (fed_delay >= 15) AS n_late_fed,
       avg(depdelay) FILTER (fed_delay >= 15) AS avgdelay_late_fed,
       avg(depdelay) FILTER (fed_delay < 15) AS avgdelay_other
FROM (
    SELECT *, lag(dest) OVER w AS fed_at, lag(arrdelay) OVER w AS fed_delay
    FROM timed_flights
    WHERE cancelled = 0 AND diverted = 0 AND arrdelay IS NOT NULL AND sched_dep IS NOT NULL
      AND uniquecarrier IS NOT NULL AND flightnum IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL
    WINDOW w AS (PARTITION BY flightdate, uniquecarrier, flightnum ORDER BY sched_dep, record_id)
)
WHERE origin = fed_at
GROUP BY uniquecarrier
