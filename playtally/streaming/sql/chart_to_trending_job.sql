SELECT *, CASE WHEN recent_playcount IS NOT NULL AND row_number() OVER trend <= 5
               THEN row_number() OVER trend END::INT AS trending_position
FROM (
    SELECT artist, track, count(*) AS stored_events, sum(playcount)::BIGINT AS total_playcount,
           (sum(playcount) FILTER (polled_at BETWEEN '2026-10-26 20:45:00Z' AND '2026-10-26 21:00:00Z'))
               ::BIGINT AS recent_playcount
    FROM published_entries
    GROUP BY artist, track
)
WINDOW trend AS (ORDER BY recent_playcount DESC, artist, track)
