SELECT country,
       row_number() OVER (PARTITION BY country ORDER BY sum(playcount) DESC, artist, track)::INT AS position,
       artist, track, sum(playcount)::BIGINT AS play_count
FROM stored_plays
WHERE event_time BETWEEN '2026-10-26 20:45:00Z' AND '2026-10-26 21:00:00Z'
GROUP BY country, artist, track
QUALIFY position <= 5
