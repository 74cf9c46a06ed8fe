SELECT uniquecarrier, len(delays) AS n_flights, delays[(len(delays) * 50 + 99) // 100] AS p50,
       delays[(len(delays) * 90 + 99) // 100] AS p90, delays[(len(delays) * 99 + 99) // 100] AS p99,
       delays[-1] AS max_delay
FROM (
    SELECT uniquecarrier, list(arrdelay ORDER BY arrdelay) AS delays
    FROM flights
    WHERE cancelled = 0 AND diverted = 0 AND uniquecarrier IS NOT NULL AND arrdelay IS NOT NULL
    GROUP BY uniquecarrier
)
