WITH batch AS (
    SELECT artist, count(*) AS listened
    FROM listens
    WHERE listened_at IS NULL OR listened_at < '2026-10-26 00:00:00Z'
    GROUP BY artist
), speed AS (
    SELECT artist, count(*) AS played
    FROM stored_events
    WHERE event_class = 'play'
      AND event_time BETWEEN '2026-10-26 00:00:00Z' AND '2026-10-26 21:00:00Z'
    GROUP BY artist
)
SELECT artist, coalesce(listened, 0) AS batch_listens, coalesce(played, 0) AS speed_plays,
       batch_listens + speed_plays AS total_plays,
       row_number() OVER (ORDER BY total_plays DESC, artist) AS position
FROM batch
FULL JOIN speed USING (artist)
WHERE artist <> ''
