SELECT file_name, line_no, len(fields)::INTEGER AS field_count,
       nullif(concat_ws(',',
           if(fields[1] IS NOT NULL AND flightdate IS NULL, 'flightdate', NULL),
           if(fields[6] IS NOT NULL AND deptime IS NULL, 'deptime', NULL),
           if(fields[7] IS NOT NULL AND depdelay IS NULL, 'depdelay', NULL),
           if(fields[8] IS NOT NULL AND arrtime IS NULL, 'arrtime', NULL),
           if(fields[9] IS NOT NULL AND arrdelay IS NULL, 'arrdelay', NULL),
           if(fields[10] IS NOT NULL AND cancelled IS NULL, 'cancelled', NULL),
           if(fields[11] IS NOT NULL AND diverted IS NULL, 'diverted', NULL)), '') AS bad_columns,
       CASE WHEN field_count < 11 THEN 'short' WHEN field_count > 11 THEN 'long' ELSE 'unparsable' END AS bad_reason,
       line_text
FROM csv_flights
WHERE field_count <> 11 OR bad_columns IS NOT NULL
