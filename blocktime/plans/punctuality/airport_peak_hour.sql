WITH spans AS (
    SELECT airport, date_trunc('month', moment)::DATE AS month_start, moment AS peak_start,
           count(*) OVER (PARTITION BY airport ORDER BY moment
                          RANGE BETWEEN CURRENT ROW AND INTERVAL 59 MINUTE FOLLOWING) AS movements
    FROM (
        SELECT origin AS airport, actual_dep AS moment FROM timed_flights WHERE cancelled = 0
        UNION ALL SELECT dest, actual_arr FROM timed_flights WHERE cancelled = 0 AND diverted = 0
    )
    WHERE airport IS NOT NULL AND moment IS NOT NULL
)
SELECT * FROM spans
QUALIFY row_number() OVER (PARTITION BY airport, month_start ORDER BY movements DESC, peak_start) = 1
