WITH songs AS (
    SELECT artist, track, count(*) FILTER (event_time >= '2026-10-26 20:45:00Z') AS current_events,
           count(*) - current_events AS previous_events, current_events - previous_events AS gain
    FROM stored_plays
    WHERE event_time BETWEEN '2026-10-26 20:30:00Z' AND '2026-10-26 21:00:00Z'
    GROUP BY artist, track
)
SELECT row_number() OVER (ORDER BY gain DESC, artist, track)::INT AS position, *
FROM songs
WHERE gain > 0
QUALIFY position <= 20
