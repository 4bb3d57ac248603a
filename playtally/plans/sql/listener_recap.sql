WITH known AS (
    SELECT listener_id, nullif(artist, '') AS artist, timezone('Europe/Dublin', listened_at)::DATE AS day
    FROM listens
    WHERE listener_id IS NOT NULL
), favourites AS (
    SELECT DISTINCT ON (listener_id) listener_id, artist AS top_artist
    FROM known
    WHERE artist IS NOT NULL
    GROUP BY listener_id, artist
    ORDER BY count(*) DESC, artist
), streaks AS (
    SELECT *, count(DISTINCT day) OVER (PARTITION BY listener_id, day - nth_day) AS streak
    FROM (SELECT *, dense_rank() OVER (PARTITION BY listener_id ORDER BY day)::INT AS nth_day FROM known)
)
SELECT listener_id, count(*) AS listen_count, count(DISTINCT artist) AS artist_count, top_artist,
       count(DISTINCT day) AS active_days, max(streak) AS longest_streak
FROM streaks
LEFT JOIN favourites USING (listener_id)
GROUP BY listener_id, top_artist
