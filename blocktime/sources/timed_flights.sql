-- The flights with their scheduled and actual local times.
WITH clocks AS (
    SELECT *,
           CASE WHEN deptime BETWEEN 0 AND 2400 AND deptime % 100 < 60
                THEN ((deptime // 100 * 60 + deptime % 100 - depdelay::BIGINT) % 1440 + 1440) % 1440 END AS dep_minute,
           CASE WHEN arrtime BETWEEN 0 AND 2400 AND arrtime % 100 < 60
                THEN ((arrtime // 100 * 60 + arrtime % 100 - arrdelay::BIGINT) % 1440 + 1440) % 1440 END AS arr_minute
    FROM flights
)
SELECT *,
       flightdate + to_minutes(dep_minute) AS sched_dep,
       flightdate + to_minutes(arr_minute + 1440 * (arr_minute < dep_minute)::INTEGER) AS sched_arr,
       sched_dep + to_minutes(depdelay::BIGINT) AS actual_dep,
       sched_arr + to_minutes(arrdelay::BIGINT) AS actual_arr
FROM clocks
