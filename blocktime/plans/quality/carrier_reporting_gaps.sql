WITH reported AS (
    SELECT DISTINCT uniquecarrier, flightdate FROM flights JOIN carriers ON uniquecarrier = carrier_code
)
SELECT a.uniquecarrier, a.flightdate + 1 AS gap_start, min(b.flightdate) - 1 AS gap_end,
       (min(b.flightdate) - a.flightdate - 1)::INTEGER AS gap_days
FROM reported a JOIN reported b ON a.uniquecarrier = b.uniquecarrier AND b.flightdate > a.flightdate
GROUP BY a.uniquecarrier, a.flightdate
HAVING gap_days >= 3
