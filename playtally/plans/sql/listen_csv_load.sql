WITH texts AS (
    SELECT file_path, list_transform(['Listener', 'Time', 'Artist', 'Track', 'Album'], lambda name:
        nullif(fields[list_position(header, name)], '')) AS cells
    FROM uploaded_lines
    WHERE line_no > 1 AND len(fields) <= len(header)
      AND list_has_all(header, ['Artist', 'Track', 'Album'])
)
SELECT file_path, try_cast(regexp_extract(cells[1], '^-?\d+$') AS BIGINT) AS listener_id,
       try_cast(regexp_extract(
           cells[2], '^\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)?$'
       ) AS TIMESTAMPTZ) AS listened_at,
       cells[3] AS artist, cells[4] AS track, cells[5] AS album
FROM texts
