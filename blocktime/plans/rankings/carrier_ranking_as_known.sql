WITH keyed AS (
    SELECT *, (received_at AT TIME ZONE 'UTC')::DATE AS received_on
    FROM flights
    WHERE flightdate IS NOT NULL AND uniquecarrier IS NOT NULL AND flightnum IS NOT NULL
      AND origin IS NOT NULL AND dest IS NOT NULL
), versions AS (
    SELECT *, lead(received_on, 1, DATE '9999-12-31') OVER (
                  PARTITION BY flightdate, uniquecarrier, flightnum, origin, dest ORDER BY received_at, record_id
              ) AS replaced_on
    FROM keyed
), month_ends AS (
    SELECT last_day(unnest(generate_series(date_trunc('month', min(received_on)), max(received_on), INTERVAL 1 MONTH)))
               AS known_on
    FROM keyed
)
SELECT known_on, uniquecarrier, count(*) AS n_flights, avg(arrdelay) AS avgdelay,
       row_number() OVER (PARTITION BY known_on ORDER BY avgdelay, uniquecarrier) AS rk
FROM versions JOIN month_ends ON received_on <= known_on AND known_on < replaced_on
WHERE cancelled = 0 AND diverted = 0 AND arrdelay IS NOT NULL
GROUP BY known_on, uniquecarrier
