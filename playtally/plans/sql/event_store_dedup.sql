SELECT event_id, artist, track, playcount, count(*) OVER alike AS copies
FROM stored_events
WHERE sent_time IS NOT NULL
WINDOW alike AS (
    PARTITION BY sent_time, event_timestamp, artist, track, listeners, playcount, country, event_type
)
QUALIFY row_number() OVER (alike ORDER BY processed_time, event_id) = 1
UNION ALL
SELECT event_id, artist, track, playcount, 1
FROM music_events
WHERE sent_time IS NULL
