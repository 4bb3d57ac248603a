SELECT kpi, amount, format('{:,}', amount) AS display
FROM (
    SELECT 'total_events' AS kpi, count(*) AS amount FROM music_events
    UNION ALL
    SELECT 'active_songs', count(DISTINCT (artist, track))
    FROM stored_plays
    WHERE event_time BETWEEN '2026-10-26 20:55:00Z' AND '2026-10-26 21:00:00Z'
    UNION ALL
    SELECT 'unique_artists', count(DISTINCT nullif(artist, '')) FROM listens
    UNION ALL
    SELECT 'unique_tracks', count(DISTINCT nullif(track, '')) FROM listens
)
