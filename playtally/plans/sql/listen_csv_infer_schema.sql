WITH cells AS (
    SELECT file_path, column_no::INT AS column_no, header[column_no] AS column_name,
           CASE WHEN line_no > 1 THEN nullif(fields[column_no], '') END AS value
    FROM (SELECT *, generate_subscripts(header, 1) AS column_no FROM uploaded_lines)
    WHERE len(fields) <= len(header)
)
SELECT file_path, column_no, column_name,
       CASE count(value)
           WHEN 0 THEN 'string'
           WHEN count(try_cast(regexp_extract(value, '^-?\d+$') AS BIGINT)) THEN 'bigint'
           WHEN count(*) FILTER (regexp_full_match(value, '-?\d+(\.\d+)?')) THEN 'double'
           WHEN count(*) FILTER (lower(value) IN ('true', 'false')) THEN 'boolean'
           WHEN count(try_cast(regexp_extract(
               value, '^\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)?$'
           ) AS TIMESTAMPTZ)) THEN 'timestamp'
           ELSE 'string' END AS inferred_type,
       count(value) AS filled
FROM cells
GROUP BY file_path, column_no, column_name
