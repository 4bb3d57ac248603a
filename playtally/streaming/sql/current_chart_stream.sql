SELECT chart_id, position, poll_id, polled_at, artist, track, playcount
FROM polled_entries
QUALIFY rank() OVER (PARTITION BY chart_id ORDER BY polled_at DESC, poll_id DESC) = 1
