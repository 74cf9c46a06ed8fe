WITH ranked AS (
    SELECT airport, count(*) AS total, row_number() OVER (ORDER BY count(*) DESC, airport) AS rk
    FROM (SELECT origin AS airport FROM flights UNION ALL SELECT dest FROM flights)
    WHERE airport IS NOT NULL
    GROUP BY airport
), fit AS (
    SELECT regr_intercept(ln(total), ln(rk)) AS intercept, regr_slope(ln(total), ln(rk)) AS slope,
           regr_r2(ln(total), ln(rk)) AS r_squared
    FROM ranked
    HAVING count(DISTINCT total) > 1
)
SELECT airport, total, rk, sum(total) OVER (ORDER BY rk) / sum(total) OVER () AS cumulative_share,
       exp(intercept + slope * ln(rk)) AS fitted_total, slope, r_squared
FROM ranked LEFT JOIN fit ON true
