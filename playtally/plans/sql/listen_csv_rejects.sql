WITH files AS (
    SELECT file_path, header,
           CASE WHEN NOT ends_with(file_path, '.csv') THEN 'ignored'
                WHEN header IS NULL THEN 'empty'
                WHEN NOT list_has_all(header, ['Artist', 'Track', 'Album']) THEN 'missing_columns'
           END AS reason
    FROM listen_files
    LEFT JOIN (SELECT file_path, header FROM uploaded_lines WHERE line_no = 1) USING (file_path)
)
SELECT file_path, NULL::INT AS record_no, reason,
       coalesce(array_to_string(header, ','), '') AS detail
FROM files
WHERE reason IS NOT NULL
UNION ALL
SELECT file_path, (line_no - 1)::INT, 'too_many_fields', line
FROM uploaded_lines
WHERE len(fields) > len(header) AND file_path IN (SELECT file_path FROM files WHERE reason IS NULL)
