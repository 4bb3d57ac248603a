WITH heads AS (
    SELECT ranking, list({'name': name, 'listen_count': listen_count} ORDER BY position) AS head
    FROM ranked_names
    WHERE position <= 10
    GROUP BY ranking
), songs AS (
    SELECT artist, track, sum(playcount)::BIGINT AS play_count
    FROM stored_plays
    WHERE event_time BETWEEN '2026-10-26 20:45:00Z' AND '2026-10-26 21:00:00Z'
    GROUP BY artist, track
)
SELECT '2026-10-26T21:00:00+00:00' AS updated,
       coalesce((SELECT head FROM heads WHERE ranking = 'top-artists'), []) AS top_artists,
       coalesce((SELECT head FROM heads WHERE ranking = 'top-tracks'), []) AS top_tracks,
       coalesce((SELECT head FROM heads WHERE ranking = 'top-albums'), []) AS top_albums,
       coalesce((SELECT list(songs ORDER BY play_count DESC, artist, track)[1:5] FROM songs), [])
           AS trending_now,
       coalesce(round(sum(latency_ms) FILTER (isfinite(latency_ms)) / count(*), 2), 0)
           AS average_latency_ms,
       count(*) AS samples
FROM stream_performance
