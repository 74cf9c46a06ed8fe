WITH legs AS (
    SELECT * FROM timed_flights
    WHERE cancelled = 0 AND diverted = 0 AND origin IS NOT NULL AND dest IS NOT NULL
      AND actual_dep IS NOT NULL AND actual_arr IS NOT NULL
)
SELECT a.record_id AS inbound_id, b.record_id AS onward_id, a.dest AS airport,
       date_diff('minute', a.actual_arr, b.actual_dep) AS ground_minutes
FROM legs a JOIN legs b USING (flightdate, uniquecarrier, flightnum)
WHERE b.origin = a.dest AND date_diff('minute', a.sched_arr, b.sched_dep) BETWEEN 1 AND 240
