WITH cells AS (
    SELECT unnest(['listener_id', 'listened_at', 'artist', 'track', 'album', 'export_day']) AS column_name,
           unnest([listener_id::TEXT, listened_at::TEXT, artist, track, album, export_day::TEXT]) AS value,
           unnest([false, false, true, true, true, false]) AS is_text
    FROM listens
)
SELECT column_name, count(*) AS total_rows, count(*) - count(value) AS null_rows,
       CASE WHEN is_text THEN count(*) FILTER (value = '') END AS empty_rows,
       count(DISTINCT value) AS distinct_values,
       CASE WHEN is_text THEN max(length(value))::INT END AS max_length
FROM cells
GROUP BY column_name, is_text
