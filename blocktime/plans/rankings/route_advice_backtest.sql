WITH arrived AS (
    SELECT origin, dest, uniquecarrier, date_trunc('month', flightdate)::DATE AS month_start, arrdelay
    FROM flights
    WHERE cancelled = 0 AND diverted = 0 AND flightdate IS NOT NULL AND uniquecarrier IS NOT NULL
      AND origin IS NOT NULL AND dest IS NOT NULL AND arrdelay IS NOT NULL
), advice AS (
    SELECT origin, dest, flying.month_start, uniquecarrier AS advised
    FROM (SELECT DISTINCT * EXCLUDE (arrdelay) FROM arrived) flying
    JOIN arrived past USING (origin, dest, uniquecarrier)
    WHERE date_diff('month', past.month_start, flying.month_start) BETWEEN 1 AND 3
    GROUP BY origin, dest, flying.month_start, uniquecarrier
    QUALIFY row_number() OVER (PARTITION BY origin, dest, flying.month_start ORDER BY avg(arrdelay), uniquecarrier) = 1
), choices AS (
    SELECT origin, dest, month_start, count(*) FILTER (uniquecarrier = advised) AS n,
           avg(arrdelay) FILTER (uniquecarrier != advised) - avg(arrdelay) FILTER (uniquecarrier = advised) AS saved
    FROM arrived JOIN advice USING (origin, dest, month_start)
    GROUP BY ALL
)
SELECT month_start, count(*) AS n_choices, count(*) FILTER (saved > 0) AS n_better,
       sum(n)::BIGINT AS n_advised_flights, sum(n * saved) / sum(n) AS minutes_saved
FROM choices
WHERE saved IS NOT NULL
GROUP BY month_start
