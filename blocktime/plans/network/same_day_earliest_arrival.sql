WITH RECURSIVE legs AS (
    SELECT * FROM timed_flights
    WHERE cancelled = 0 AND diverted = 0 AND origin IS NOT NULL AND dest IS NOT NULL
      AND actual_dep IS NOT NULL AND actual_arr IS NOT NULL
), reach AS (
    SELECT origin AS start_airport, flightdate, dest AS airport, actual_arr
    FROM legs WHERE origin IN ('CMI', 'BWI', 'MIA', 'LAX', 'IAH', 'SFO')
    UNION
    SELECT r.start_airport, r.flightdate, l.dest, l.actual_arr
    FROM reach r
    JOIN legs l ON l.flightdate = r.flightdate AND l.origin = r.airport
        AND l.actual_dep >= r.actual_arr + INTERVAL 30 MINUTE
)
SELECT start_airport, flightdate, airport, min(actual_arr) AS earliest_arrival
FROM reach
WHERE airport <> start_airport
GROUP BY ALL
