WITH polls AS (
    SELECT poll_id, lead(poll_id) OVER (PARTITION BY chart_id ORDER BY polled_at, poll_id) AS next_id
    FROM checked_polls
    WHERE usable
), later AS (
    SELECT poll_id, artist, track, chart_id, min(position) AS new_position
    FROM polled_entries
    WHERE is_song
    GROUP BY ALL
), earlier AS (
    SELECT next_id AS poll_id, artist, track, chart_id, new_position AS old_position
    FROM later
    JOIN polls USING (poll_id)
    WHERE next_id IS NOT NULL
)
SELECT poll_id, artist, track, chart_id,
       CASE WHEN old_position IS NULL THEN 'entered'
            WHEN new_position IS NULL THEN 'left'
            WHEN new_position < old_position THEN 'up'
            ELSE 'down' END AS movement,
       old_position, new_position
FROM later
FULL JOIN earlier USING (poll_id, artist, track, chart_id)
WHERE old_position IS DISTINCT FROM new_position
