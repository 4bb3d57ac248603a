WITH main_polls AS (
    SELECT polled_at, max(poll_id) AS poll_id
    FROM checked_polls
    WHERE usable AND chart_id = (
        SELECT chart_id FROM chart_polls GROUP BY chart_id ORDER BY count(*) DESC, chart_id LIMIT 1
    )
    GROUP BY polled_at
), tagged AS (
    SELECT event_id, artist, track, poll_id
    FROM stored_events
    ASOF LEFT JOIN main_polls ON event_time >= polled_at
)
SELECT event_id, poll_id, min(position) AS position
FROM tagged
LEFT JOIN polled_entries USING (poll_id, artist, track)
GROUP BY event_id, poll_id
