SELECT flightdate, uniquecarrier, flightnum, origin, dest, count(*) AS n_records,
       count(DISTINCT [deptime, depdelay, arrtime, arrdelay, cancelled, diverted]) AS n_versions,
       nullif(concat_ws(',',
           if(count(DISTINCT [deptime]) > 1, 'deptime', NULL),
           if(count(DISTINCT [depdelay]) > 1, 'depdelay', NULL),
           if(count(DISTINCT [arrtime]) > 1, 'arrtime', NULL),
           if(count(DISTINCT [arrdelay]) > 1, 'arrdelay', NULL),
           if(count(DISTINCT [cancelled]) > 1, 'cancelled', NULL),
           if(count(DISTINCT [diverted]) > 1, 'diverted', NULL)), '') AS differing_columns
FROM flights
WHERE flightdate IS NOT NULL AND uniquecarrier IS NOT NULL AND flightnum IS NOT NULL
  AND origin IS NOT NULL AND dest IS NOT NULL
GROUP BY flightdate, uniquecarrier, flightnum, origin, dest
HAVING count(*) > 1
