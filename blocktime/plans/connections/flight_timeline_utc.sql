SELECT *, date_diff('minute', actual_dep, actual_arr) AS elapsed_minutes
FROM (
    SELECT record_id,
           to_timestamp(epoch(f.sched_dep) - 60 * o.utc_offset_minutes) AS sched_dep,
           to_timestamp(epoch(f.actual_dep) - 60 * o.utc_offset_minutes) AS actual_dep,
           to_timestamp(epoch(f.sched_arr) - 60 * d.utc_offset_minutes) AS sched_arr,
           to_timestamp(epoch(f.actual_arr) - 60 * d.utc_offset_minutes) AS actual_arr
    FROM timed_flights f LEFT JOIN airports o ON origin = o.airport_code LEFT JOIN airports d ON dest = d.airport_code
)
