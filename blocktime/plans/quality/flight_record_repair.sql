WITH listed AS (
    SELECT 'airport' AS kind, airport_code AS code FROM airports
    UNION ALL SELECT 'carrier', carrier_code FROM carriers
), in_use AS (
    SELECT DISTINCT unnest(['carrier', 'airport', 'airport']) AS kind, unnest([uniquecarrier, origin, dest]) AS code
    FROM flights
), spellings AS (
    SELECT *,
           translate(trim(code, ' ' || chr(160)), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS meant
    FROM in_use ANTI JOIN listed USING (kind, code)
), typos AS (
    SELECT s.* FROM spellings s JOIN listed l ON l.kind = s.kind AND l.code = s.meant
), mended AS (
    SELECT f.*, c.meant AS new_carrier, o.meant AS new_origin, d.meant AS new_dest,
           CASE WHEN abs(depdelay) > abs(arrdelay) AND abs(depdelay - arrdelay) BETWEEN 1260 AND 1620
                THEN depdelay + if(depdelay > 0, -1440, 1440) END AS new_depdelay,
           CASE WHEN abs(arrdelay) > abs(depdelay) AND abs(depdelay - arrdelay) BETWEEN 1260 AND 1620
                THEN arrdelay + if(arrdelay > 0, -1440, 1440) END AS new_arrdelay
    FROM flights f
    LEFT JOIN typos c ON c.kind = 'carrier' AND c.code = uniquecarrier
    LEFT JOIN typos o ON o.kind = 'airport' AND o.code = origin
    LEFT JOIN typos d ON d.kind = 'airport' AND d.code = dest
)
SELECT record_id, coalesce(new_carrier, uniquecarrier) AS uniquecarrier,
       coalesce(new_origin, origin) AS origin, coalesce(new_dest, dest) AS dest,
       coalesce(new_depdelay, depdelay) AS depdelay, coalesce(new_arrdelay, arrdelay) AS arrdelay,
       concat_ws(',', if(new_carrier IS NULL, NULL, 'uniquecarrier'), if(new_origin IS NULL, NULL, 'origin'),
                 if(new_dest IS NULL, NULL, 'dest'), if(new_depdelay IS NULL, NULL, 'depdelay'),
                 if(new_arrdelay IS NULL, NULL, 'arrdelay')) AS repaired_columns
FROM mended
WHERE repaired_columns != ''
