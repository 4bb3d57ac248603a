WITH steps AS (
    SELECT artist, track, lead(artist) OVER history AS next_artist, lead(track) OVER history AS next_track,
           lead(listened_at) OVER history - listened_at AS pause
    FROM listens
    WHERE listener_id IS NOT NULL AND listened_at IS NOT NULL AND artist <> '' AND track <> ''
    WINDOW history AS (PARTITION BY listener_id ORDER BY listened_at, artist, track)
)
SELECT artist, track,
       row_number() OVER (
           PARTITION BY artist, track ORDER BY count(*) DESC, next_artist, next_track
       )::INT AS position,
       next_artist, next_track, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY artist, track) AS share
FROM steps
WHERE pause <= INTERVAL 30 MINUTES AND (artist <> next_artist OR track <> next_track)
GROUP BY artist, track, next_artist, next_track
QUALIFY position <= 3
