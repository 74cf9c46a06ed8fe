WITH leaders AS (
    SELECT * FROM (
        SELECT origin, date_trunc('month', flightdate)::DATE AS month_start, uniquecarrier, avg(depdelay) AS avgdelay
        FROM flights
        WHERE cancelled = 0 AND flightdate IS NOT NULL AND origin IS NOT NULL
          AND uniquecarrier IS NOT NULL AND depdelay IS NOT NULL
        GROUP BY ALL
    )
    QUALIFY row_number() OVER (PARTITION BY origin, month_start ORDER BY avgdelay, uniquecarrier) = 1
), changes AS (
    SELECT *, (lag(uniquecarrier) OVER w = uniquecarrier
               AND lag(month_start) OVER w + INTERVAL 1 MONTH = month_start) IS NOT TRUE AS takes_over
    FROM leaders WINDOW w AS (PARTITION BY origin ORDER BY month_start)
)
SELECT origin, min(month_start) AS valid_from, (max(month_start) + INTERVAL 1 MONTH)::DATE AS valid_to,
       uniquecarrier, count(*)::INTEGER AS n_months
FROM (SELECT *, count_if(takes_over) OVER (PARTITION BY origin ORDER BY month_start) AS period FROM changes)
GROUP BY origin, uniquecarrier, period
