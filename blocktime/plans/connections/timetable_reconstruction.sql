WITH newest AS (
    SELECT uniquecarrier, flightnum, origin, dest, flightdate,
           (hour(sched_dep) * 100 + minute(sched_dep))::INTEGER AS sched_deptime,
           (hour(sched_arr) * 100 + minute(sched_arr))::INTEGER AS lands
    FROM timed_flights
    WHERE COLUMNS(['flightdate', 'uniquecarrier', 'flightnum', 'origin', 'dest']) IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY flightdate, uniquecarrier, flightnum, origin, dest ORDER BY received_at DESC, record_id DESC) = 1
), compared AS (
    SELECT *, lag(sched_deptime) OVER service = sched_deptime AND flightdate - lag(flightdate) OVER service <= 14 AS goes_on
    FROM newest
    WHERE sched_deptime IS NOT NULL
    WINDOW service AS (PARTITION BY uniquecarrier, flightnum, origin, dest ORDER BY flightdate)
), periods AS (
    SELECT *, max(if(goes_on, NULL, flightdate)) OVER (
        PARTITION BY uniquecarrier, flightnum, origin, dest ORDER BY flightdate) AS first_day
    FROM compared
), counted AS (
    SELECT *, count(lands) OVER (PARTITION BY uniquecarrier, flightnum, origin, dest, first_day, lands) AS alike
    FROM periods
)
SELECT uniquecarrier, flightnum, origin, dest, first_day, max(flightdate) AS last_day, sched_deptime,
       first(lands ORDER BY alike DESC, lands) AS sched_arrtime,
       array_to_string(list_sort(list(DISTINCT isodow(flightdate))), '') AS weekdays, count(*) AS n_flights
FROM counted
GROUP BY uniquecarrier, flightnum, origin, dest, first_day, sched_deptime
