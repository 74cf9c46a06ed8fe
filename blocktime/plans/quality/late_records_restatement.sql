SELECT month_start, uniquecarrier, count(*) FILTER (NOT late) AS n_published,
       avg(arrdelay) FILTER (NOT late) AS published_avgdelay, count(*) FILTER (late) AS n_late,
       avg(arrdelay) AS restated_avgdelay
FROM (
    SELECT *, date_trunc('month', flightdate)::DATE AS month_start,
           epoch(received_at) >= epoch(month_start + INTERVAL 1 MONTH + INTERVAL 7 DAY) AS late
    FROM flights
)
WHERE cancelled = 0 AND diverted = 0 AND flightdate IS NOT NULL AND uniquecarrier IS NOT NULL AND arrdelay IS NOT NULL
GROUP BY month_start, uniquecarrier
HAVING n_late > 0
