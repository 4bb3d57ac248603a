-- The records of every .csv upload, split into fields. Line 1 is the header.
SELECT file_path, line_no, line,
       list_transform(regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1), lambda field:
           CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END) AS fields,
       first_value(fields) OVER (PARTITION BY file_path ORDER BY line_no) AS header
FROM (
    SELECT file_path, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM (
        SELECT file_path, regexp_extract_all(ltrim(body, chr(65279)), '("[^"]*"|[^"\r\n])+') AS lines
        FROM listen_files
        WHERE ends_with(file_path, '.csv')
    )
)
