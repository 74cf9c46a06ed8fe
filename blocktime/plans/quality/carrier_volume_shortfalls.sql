WITH daily AS (
    SELECT uniquecarrier, flightdate, count(*) AS n
    FROM flights JOIN carriers ON carrier_code = uniquecarrier
    WHERE flightdate IS NOT NULL
    GROUP BY ALL
), calendar AS (
    SELECT uniquecarrier, unnest(generate_series(min(flightdate), max(flightdate), INTERVAL 1 DAY))::DATE AS flightdate
    FROM daily
    GROUP BY uniquecarrier
)
SELECT c.uniquecarrier, c.flightdate, coalesce(any_value(own.n), 0) AS n_records, median(other.n) AS usual_records
FROM calendar c
LEFT JOIN daily own USING (uniquecarrier, flightdate)
JOIN daily other ON other.uniquecarrier = c.uniquecarrier AND abs(other.flightdate - c.flightdate) IN (7, 14, 21, 28)
GROUP BY c.uniquecarrier, c.flightdate
HAVING min(other.flightdate) < c.flightdate AND max(other.flightdate) > c.flightdate
   AND n_records < usual_records / 2 AND n_records < usual_records - 3 * sqrt(usual_records)
