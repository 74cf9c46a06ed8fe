-- The CSV lines as typed flights. A field that is not of its type is null.
SELECT file_name, line_no, line_text, fields,
       try_cast(regexp_extract(fields[1], '^\d{4}-\d\d-\d\d$') AS DATE) AS flightdate,
       fields[2] AS uniquecarrier,
       fields[3] AS flightnum,
       fields[4] AS origin,
       fields[5] AS dest,
       try_cast(regexp_extract(fields[6], '^[+-]?\d+$') AS INTEGER) AS deptime,
       try_cast(regexp_extract(fields[7], '^[+-]?(\d+\.?\d*|\.\d+)$') AS DOUBLE) AS depdelay,
       try_cast(regexp_extract(fields[8], '^[+-]?\d+$') AS INTEGER) AS arrtime,
       try_cast(regexp_extract(fields[9], '^[+-]?(\d+\.?\d*|\.\d+)$') AS DOUBLE) AS arrdelay,
       try_cast(regexp_extract(fields[10], '^[+-]?(\d+\.?\d*|\.\d+)$') AS DOUBLE) AS cancelled,
       try_cast(regexp_extract(fields[11], '^[+-]?(\d+\.?\d*|\.\d+)$') AS DOUBLE) AS diverted
FROM csv_fields
