WITH listed AS (
    SELECT uniquecarrier, flightnum, origin, dest, date_trunc('month', flightdate)::DATE AS month_start,
           count(*) AS n_flights, count(*) FILTER (cancelled = 1 OR diverted = 1 OR arrdelay >= 15) AS n_bad
    FROM flights
    WHERE flightdate IS NOT NULL AND uniquecarrier IS NOT NULL AND flightnum IS NOT NULL
      AND origin IS NOT NULL AND dest IS NOT NULL
    GROUP BY ALL
    HAVING n_flights >= 10 AND n_bad > n_flights / 2
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY uniquecarrier, flightnum, origin, dest ORDER BY month_start) AS place
    FROM listed
)
SELECT a.* EXCLUDE (place), count(*)::INTEGER AS streak_months
FROM numbered a JOIN numbered b USING (uniquecarrier, flightnum, origin, dest)
WHERE b.place <= a.place AND date_diff('month', b.month_start, a.month_start) = a.place - b.place
GROUP BY ALL
