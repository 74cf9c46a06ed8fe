WITH used AS (
    SELECT 'origin' AS column_name, origin AS code FROM flights
    UNION ALL SELECT 'dest', dest FROM flights
    UNION ALL SELECT 'uniquecarrier', uniquecarrier FROM flights
), listed AS (
    SELECT 'origin' AS column_name, airport_code AS code FROM airports
    UNION ALL SELECT 'dest', airport_code FROM airports
    UNION ALL SELECT 'uniquecarrier', carrier_code FROM carriers
)
SELECT u.column_name, u.code, count(*) AS n_records, s.code AS suggestion
FROM used u
ANTI JOIN listed l ON l.column_name = u.column_name AND l.code = u.code
LEFT JOIN listed s ON s.column_name = u.column_name
    AND s.code = translate(trim(u.code, ' ' || chr(160)), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
WHERE u.code IS NOT NULL
GROUP BY ALL
