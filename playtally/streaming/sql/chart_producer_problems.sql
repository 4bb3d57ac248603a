SELECT poll_id, min(position) AS position, 'bad_entry' AS problem
FROM polled_entries
WHERE NOT is_complete
GROUP BY poll_id
UNION ALL
SELECT poll_id, NULL,
       CASE WHEN http_status IS NULL THEN 'timeout'
            WHEN http_status >= 400 THEN 'error_status'
            ELSE 'no_tracks' END
FROM checked_polls
WHERE NOT usable
