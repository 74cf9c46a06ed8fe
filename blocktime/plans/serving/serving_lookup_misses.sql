WITH held AS (SELECT * FROM served_entries WHERE entity IS NOT NULL AND avgdelay IS NOT NULL)
SELECT ranking, origin, dest, reason, count(*) AS n_lookups
FROM (
    SELECT ranking, origin, ranking = 'top10airlinesbyxy' AS by_route, CASE WHEN by_route THEN l.dest END AS dest,
           CASE WHEN coalesce(ranking, '') NOT IN ('top10airlinesfromx', 'top10airportsfromx', 'top10airlinesbyxy')
                    THEN 'unknown_ranking'
                WHEN max_rows < 1 THEN 'no_rows_wanted'
                WHEN origin IS NULL OR (by_route AND l.dest IS NULL) THEN 'missing_airport'
                WHEN NOT EXISTS (FROM held e WHERE e.ranking = l.ranking AND e.origin = l.origin
                                               AND (e.ranking <> 'top10airlinesbyxy' OR e.dest IS NOT NULL))
                    THEN 'unknown_origin'
                WHEN by_route
                    AND NOT EXISTS (FROM held e WHERE e.ranking = l.ranking AND e.origin = l.origin AND e.dest = l.dest)
                    THEN 'unknown_route'
           END AS reason
    FROM (SELECT DISTINCT * FROM ranking_lookups) l
)
WHERE reason IS NOT NULL
GROUP BY ALL
