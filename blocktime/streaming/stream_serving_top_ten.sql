SELECT *, row_number() OVER (PARTITION BY ranking, origin, dest ORDER BY avgdelay, entity) AS rk
FROM served_entries
WHERE origin IS NOT NULL AND entity IS NOT NULL AND avgdelay IS NOT NULL
  AND (dest IS NOT NULL OR ranking <> 'top10airlinesbyxy')
QUALIFY rk <= 10
