WITH RECURSIVE links AS (
    SELECT DISTINCT date_trunc('month', flightdate)::DATE AS month_start, uniquecarrier,
           unnest([origin, dest]) AS airport, unnest([dest, origin]) AS other
    FROM flights
    WHERE cancelled = 0 AND diverted = 0 AND flightdate IS NOT NULL AND uniquecarrier IS NOT NULL
      AND origin IS NOT NULL AND dest IS NOT NULL
), reach AS (
    SELECT month_start, uniquecarrier, airport, airport AS reached FROM links
    UNION
    SELECT r.month_start, r.uniquecarrier, r.airport, l.other
    FROM reach r
    JOIN links l ON l.month_start = r.month_start AND l.uniquecarrier = r.uniquecarrier AND l.airport = r.reached
)
SELECT month_start, uniquecarrier, airport, min(reached) AS component, count(*) AS component_size
FROM reach
GROUP BY ALL
