WITH measured AS (
    SELECT file_path, header, count(*) - 1 AS records,
           count(*) FILTER (len(fields) > len(header)) AS long_records,
           count(*) FILTER (len(fields) < len(header)) AS short_records
    FROM uploaded_lines
    GROUP BY file_path, header
), checked AS (
    SELECT *, list_filter(['Artist', 'Track', 'Album'], lambda name: name NOT IN header) AS missing
    FROM measured
)
SELECT file_path,
       CASE WHEN NOT ends_with(file_path, '.csv') THEN 'ignored'
            WHEN header IS NULL THEN 'empty'
            WHEN len(missing) > 0 THEN 'missing_columns'
            ELSE 'accepted' END AS status,
       coalesce(header, []) AS found_columns, coalesce(missing, []) AS missing_columns,
       coalesce(records, 0) AS records, coalesce(long_records, 0) AS long_records,
       coalesce(short_records, 0) AS short_records
FROM listen_files
LEFT JOIN checked USING (file_path)
