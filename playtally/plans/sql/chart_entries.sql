SELECT poll_id, position, chart_id, polled_at, track, artist, listeners, playcount, url
FROM polled_entries
