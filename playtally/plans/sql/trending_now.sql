SELECT row_number() OVER (ORDER BY sum(playcount) DESC, artist, track)::INT AS position, artist, track,
       sum(playcount)::BIGINT AS play_count, '15_minutes' AS "window",
       '2026-10-26T21:00:00+00:00' AS updated_at
FROM stored_plays
WHERE event_time BETWEEN '2026-10-26 20:45:00Z' AND '2026-10-26 21:00:00Z'
GROUP BY artist, track
QUALIFY position <= 5
