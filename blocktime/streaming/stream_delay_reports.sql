SELECT report, entity, count(*) AS n_flights, avg(arrdelay) AS avgdelay,
       row_number() OVER (PARTITION BY report ORDER BY avg(arrdelay), entity) AS rk
FROM (
    SELECT *, 'carrier' AS report, uniquecarrier AS entity FROM csv_flights
    UNION ALL SELECT *, 'weekday', upper(dayname(flightdate)) FROM csv_flights
)
WHERE cancelled = 0 AND diverted = 0 AND arrdelay IS NOT NULL AND entity IS NOT NULL
GROUP BY report, entity
