WITH arrived AS (
    SELECT * FROM flights
    WHERE cancelled = 0 AND diverted = 0 AND origin IS NOT NULL AND dest IS NOT NULL AND arrdelay IS NOT NULL
), quartiles AS (
    SELECT origin, dest, list(arrdelay ORDER BY arrdelay)[(count(*) + 3) // 4] AS q1,
           list(arrdelay ORDER BY arrdelay)[(3 * count(*) + 3) // 4] AS q3
    FROM arrived GROUP BY origin, dest HAVING count(*) >= 20
)
SELECT record_id, origin, dest, arrdelay, q1, q3, if(arrdelay > q3, 'late', 'early') AS side
FROM arrived JOIN quartiles USING (origin, dest)
WHERE arrdelay > q3 + 3 * (q3 - q1) OR arrdelay < q1 - 3 * (q3 - q1)
