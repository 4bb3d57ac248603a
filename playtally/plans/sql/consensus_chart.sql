WITH closing AS (
    SELECT poll_id, polled_at::DATE AS poll_day
    FROM checked_polls
    WHERE usable
    QUALIFY row_number() OVER (
        PARTITION BY chart_id, polled_at::DATE ORDER BY polled_at DESC, poll_id DESC
    ) = 1
), places AS (
    SELECT poll_day, chart_id, artist, track, min(position) AS place
    FROM polled_entries JOIN closing USING (poll_id)
    WHERE is_song
    GROUP BY ALL
), songs AS (
    SELECT poll_day, artist, track, sum(greatest(11 - place, 1))::BIGINT AS points,
           count(*) AS charts, min(place) AS best_place
    FROM places
    GROUP BY ALL
)
SELECT poll_day,
       (row_number() OVER (PARTITION BY poll_day ORDER BY points DESC, artist, track))::INT
           AS position,
       artist, track, points, charts, best_place
FROM songs
QUALIFY position <= 40
