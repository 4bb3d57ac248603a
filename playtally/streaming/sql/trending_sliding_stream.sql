SELECT window_start, window_start + INTERVAL 15 MINUTES AS window_end,
       row_number() OVER (
           PARTITION BY window_start ORDER BY sum(playcount) DESC, artist, track
       )::INT AS position,
       artist, track, sum(playcount)::BIGINT AS play_count
FROM (
    SELECT *, date_trunc('minute', event_time) - to_minutes(unnest(range(15))) AS window_start
    FROM stored_plays
)
GROUP BY window_start, artist, track
QUALIFY position <= 5
