WITH readings AS (
    SELECT chart_id, artist, track, timezone('UTC', polled_at)::DATE AS poll_day,
           max(playcount) OVER history AS high, first_value(playcount) OVER history AS opening
    FROM polled_entries
    WHERE is_song AND playcount IS NOT NULL
    WINDOW history AS (PARTITION BY chart_id, artist, track ORDER BY polled_at, poll_id, position)
)
SELECT chart_id, artist, track, poll_day, count(*) AS readings, max(high) AS high_total,
       high_total - lag(high_total, 1, opening) OVER (
           PARTITION BY chart_id, artist, track ORDER BY poll_day
       ) AS new_plays
FROM readings
GROUP BY chart_id, artist, track, poll_day, opening
