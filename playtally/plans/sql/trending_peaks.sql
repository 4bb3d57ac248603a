SELECT DISTINCT ON (artist, track)
       artist, track, event_time AS peak_at, (sum(playcount) OVER recent)::BIGINT AS peak_play_count,
       count(*) OVER recent AS peak_events
FROM stored_plays
WINDOW recent AS (PARTITION BY artist, track ORDER BY event_time RANGE INTERVAL 15 MINUTES PRECEDING)
ORDER BY peak_play_count DESC, peak_at
