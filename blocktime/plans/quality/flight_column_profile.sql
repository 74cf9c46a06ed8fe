SELECT month_start, column_name, count(*) AS n_rows, count(*) - count(cell) AS n_null,
       count(DISTINCT cell) AS n_distinct
FROM (SELECT date_trunc('month', flightdate)::DATE AS month_start,
             COLUMNS(* EXCLUDE (record_id, received_at))::VARCHAR
      FROM flights)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
    flightdate, uniquecarrier, flightnum, origin, dest, deptime, depdelay, arrtime, arrdelay, cancelled, diverted))
GROUP BY month_start, column_name
