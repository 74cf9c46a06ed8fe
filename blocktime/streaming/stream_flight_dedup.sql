SELECT DISTINCT flightdate, uniquecarrier, flightnum, origin, dest,
                deptime, depdelay, arrtime, arrdelay, cancelled, diverted
FROM flights
