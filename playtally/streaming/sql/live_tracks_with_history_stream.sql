WITH live AS (
    SELECT to_timestamp(floor(epoch(arrived_at) / 3600) * 3600) AS hour_start, artist, track,
           count(*) AS live_events
    FROM streamed_events
    WHERE artist <> '' AND track <> ''
    GROUP BY ALL
), known AS (
    SELECT *,
           (SELECT count(*) FROM listens WHERE artist = live.artist AND track = live.track) AS track_listens,
           (SELECT count(*) FROM listens WHERE artist = live.artist) AS artist_listens
    FROM live
)
SELECT *, track_listens = 0 AS is_new
FROM known
