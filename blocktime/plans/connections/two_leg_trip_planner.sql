WITH best AS (
    SELECT *, hour(sched_dep) < 12 AS morning
    FROM timed_flights
    WHERE cancelled = 0 AND diverted = 0 AND arrdelay IS NOT NULL AND sched_dep IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY origin, dest, flightdate, morning ORDER BY arrdelay, record_id) = 1
)
SELECT request_id, a.record_id AS first_record_id, b.record_id AS second_record_id,
       a.arrdelay + b.arrdelay AS total_arrdelay
FROM (SELECT DISTINCT * FROM trip_requests) r
LEFT JOIN best a ON a.morning AND a.origin = r.origin AND a.dest = r.stopover AND a.flightdate = r.start_date
LEFT JOIN best b ON NOT b.morning AND b.origin = r.stopover AND b.dest = r.dest AND b.flightdate = r.start_date + 2
