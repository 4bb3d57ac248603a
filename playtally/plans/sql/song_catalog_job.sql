WITH heard AS (
    SELECT artist, track, sum(listens)::BIGINT AS listen_count,
           first(album ORDER BY listens DESC, album) FILTER (album <> '') AS album
    FROM (SELECT artist, track, album, count(*) AS listens FROM listens GROUP BY ALL)
    GROUP BY artist, track
), played AS (
    SELECT artist, track, count(*) AS event_count FROM music_events GROUP BY ALL
), charted AS (
    SELECT artist, track, duration, url,
           count(DISTINCT chart_id) OVER (PARTITION BY artist, track) AS chart_count
    FROM polled_entries
    WHERE is_song
    QUALIFY row_number() OVER (
        PARTITION BY artist, track ORDER BY polled_at DESC, poll_id DESC, position
    ) = 1
)
SELECT artist, track, left(sha256(concat_ws(':', strlen(artist), artist, track)), 32) AS song_id,
       album, duration AS duration_seconds, url, coalesce(listen_count, 0) AS listen_count,
       coalesce(event_count, 0) AS event_count, coalesce(chart_count, 0) AS chart_count
FROM heard FULL JOIN played USING (artist, track) FULL JOIN charted USING (artist, track)
WHERE artist <> '' AND track <> ''
