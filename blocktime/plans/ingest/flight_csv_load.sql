SELECT flightdate, uniquecarrier, flightnum, origin, dest, deptime, depdelay, arrtime, arrdelay, cancelled, diverted,
       year(flightdate)::INTEGER AS flight_year
FROM csv_flights
