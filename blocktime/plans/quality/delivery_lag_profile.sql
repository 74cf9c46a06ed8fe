SELECT month_start, uniquecarrier, len(lags) AS n_flights, lags[(len(lags) * 50 + 99) // 100] AS p50_days,
       lags[(len(lags) * 95 + 99) // 100] AS p95_days, lags[(len(lags) * 99 + 99) // 100] AS p99_days,
       lags[-1] AS max_days
FROM (
    SELECT date_trunc('month', flightdate)::DATE AS month_start, uniquecarrier,
           list_sort(list(floor((epoch(received_at) - epoch(flightdate)) / 86400)::INTEGER)) AS lags
    FROM flights
    WHERE flightdate IS NOT NULL AND uniquecarrier IS NOT NULL
    GROUP BY ALL
)
