WITH benchmarked AS (
    SELECT uniquecarrier, arrdelay,
           avg(arrdelay) OVER (PARTITION BY origin, dest, date_trunc('month', flightdate) ORDER BY uniquecarrier
                               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP) AS benchmark
    FROM flights
    WHERE cancelled = 0 AND diverted = 0 AND flightdate IS NOT NULL AND arrdelay IS NOT NULL
      AND uniquecarrier IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL
), compared AS (
    SELECT uniquecarrier, count(*) AS n_compared, avg(arrdelay) AS avgdelay, avg(benchmark) AS benchmark_delay
    FROM benchmarked WHERE benchmark IS NOT NULL GROUP BY uniquecarrier
)
SELECT *, avgdelay - benchmark_delay AS excess_delay,
       row_number() OVER (ORDER BY round(avgdelay - benchmark_delay, 6), uniquecarrier) AS rk
FROM compared
