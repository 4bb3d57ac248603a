WITH polls AS (
    SELECT poll_id, row_number() OVER polling AS nth, lead(polled_at) OVER polling AS next_at
    FROM checked_polls
    WHERE usable
    WINDOW polling AS (PARTITION BY chart_id ORDER BY polled_at, poll_id)
), listed AS (
    SELECT chart_id, artist, track, nth, polled_at, next_at, min(position) AS best,
           nth - row_number() OVER (PARTITION BY chart_id, artist, track ORDER BY nth) AS missed
    FROM polled_entries
    JOIN polls USING (poll_id)
    WHERE is_song
    GROUP BY chart_id, artist, track, nth, polled_at, next_at
)
SELECT chart_id, artist, track,
       row_number() OVER (PARTITION BY chart_id, artist, track ORDER BY missed)::INT AS run_no,
       min(polled_at) AS valid_from, last(next_at ORDER BY nth) AS valid_to, count(*) AS polls,
       min(best) AS peak_position
FROM listed
GROUP BY chart_id, artist, track, missed
