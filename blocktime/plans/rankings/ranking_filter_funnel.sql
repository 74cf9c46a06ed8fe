WITH jobs(job, by_arrival) AS (
    VALUES ('carrier', true), ('weekday', true), ('route_carrier', true),
           ('origin_carrier', false), ('origin_dest', false)
), fates AS (
    SELECT job, CASE
        WHEN cancelled IS DISTINCT FROM 0 THEN 'cancelled'
        WHEN by_arrival AND diverted IS DISTINCT FROM 0 THEN 'diverted'
        WHEN NOT by_arrival AND (origin IN ('CMI', 'BWI', 'MIA', 'LAX', 'IAH', 'SFO')) IS NOT TRUE THEN 'airport'
        WHEN job = 'route_carrier' AND (origin IN ('CMI', 'IND', 'DFW', 'LAX', 'JFK', 'ATL')
            AND dest IN ('ORD', 'CMH', 'IAH', 'SFO', 'LAX', 'PHX')) IS NOT TRUE THEN 'airport'
        WHEN if(by_arrival, arrdelay, depdelay) IS NULL OR (job = 'weekday' AND flightdate IS NULL) THEN 'null'
        ELSE 'averaged' END AS fate
    FROM flights, jobs
)
SELECT job, count(*) FILTER (fate = 'cancelled') AS by_cancelled, count(*) FILTER (fate = 'diverted') AS by_diverted,
       count(*) FILTER (fate = 'airport') AS by_airport, count(*) FILTER (fate = 'null') AS by_null,
       count(*) FILTER (fate = 'averaged') AS averaged
FROM jobs LEFT JOIN fates USING (job)
GROUP BY job
