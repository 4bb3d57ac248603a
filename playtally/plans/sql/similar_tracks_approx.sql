WITH heard AS (
    SELECT listener_id, artist, track, count(*) OVER (PARTITION BY artist, track) AS audience
    FROM listens
    WHERE listener_id IS NOT NULL AND artist <> '' AND track <> ''
    GROUP BY listener_id, artist, track
    QUALIFY audience >= 5
)
SELECT a.artist AS artist_a, a.track AS track_a, b.artist AS artist_b, b.track AS track_b,
       count(*) / (a.audience + b.audience - count(*)) AS similarity
FROM heard a
JOIN heard b ON a.listener_id = b.listener_id AND (a.artist, a.track) < (b.artist, b.track)
GROUP BY a.artist, a.track, b.artist, b.track, a.audience, b.audience
HAVING similarity >= 0.5
