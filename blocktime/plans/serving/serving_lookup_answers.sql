SELECT lookup_id, row_number() OVER (PARTITION BY lookup_id ORDER BY avgdelay, entity) AS rk, entity, avgdelay
FROM (SELECT DISTINCT * FROM ranking_lookups) l
JOIN served_entries e ON l.ranking = e.ranking AND l.origin = e.origin
WHERE (l.ranking <> 'top10airlinesbyxy' OR l.dest = e.dest) AND entity IS NOT NULL AND avgdelay IS NOT NULL
QUALIFY rk <= coalesce(max_rows, 10)
