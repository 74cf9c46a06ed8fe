SELECT ranking, origin, dest, max(entity) AS entity, avgdelay, count(*) - 1 AS overwritten
FROM served_entries
WHERE origin IS NOT NULL AND avgdelay IS NOT NULL AND (dest IS NOT NULL OR ranking <> 'top10airlinesbyxy')
GROUP BY ranking, origin, dest, avgdelay
