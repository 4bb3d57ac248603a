-- Timed events as trending counts them.
SELECT coalesce(artist, 'Unknown') AS artist, coalesce(track, 'Unknown') AS track,
       coalesce(playcount, 0) AS playcount, coalesce(nullif(country, ''), 'Global') AS country,
       event_time
FROM stored_events
WHERE event_time IS NOT NULL
