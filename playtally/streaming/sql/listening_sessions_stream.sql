WITH paused AS (
    SELECT listener_id, listened_at, nullif(artist, '') AS artist,
           listened_at - lag(listened_at) OVER (PARTITION BY listener_id ORDER BY listened_at) AS pause
    FROM listens
    WHERE listener_id IS NOT NULL AND listened_at IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTES) OVER (
               PARTITION BY listener_id ORDER BY listened_at
           ) AS session_no
    FROM paused
)
SELECT listener_id, min(listened_at) AS session_start, max(listened_at) AS session_end,
       count(*) AS listen_count, count(DISTINCT artist) AS artist_count
FROM numbered
GROUP BY listener_id, session_no
