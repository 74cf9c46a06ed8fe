SELECT airport, count(airport) AS total, row_number() OVER (ORDER BY count(airport) DESC, airport) AS rk
FROM (SELECT origin AS airport FROM csv_flights UNION ALL SELECT dest FROM csv_flights)
GROUP BY airport
