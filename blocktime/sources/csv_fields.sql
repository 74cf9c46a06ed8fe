-- The non-blank CSV lines, split into unquoted fields. Empty fields are null.
SELECT file_name, line_no, line_text,
       [nullif(CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END, '')
        FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
FROM flight_lines
WHERE trim(line_text, ' ') <> ''
