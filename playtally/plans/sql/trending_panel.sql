WITH moments AS (
    SELECT unnest(['2026-10-26 03:40:00Z', '2026-10-26 21:00:00Z'])::TIMESTAMPTZ AS as_of
), bars AS (
    SELECT as_of, track || ' (' || artist || ')' AS label, sum(playcount)::BIGINT AS play_count,
           row_number() OVER (PARTITION BY as_of ORDER BY play_count DESC, artist, track) AS position
    FROM moments
    JOIN stored_plays ON event_time BETWEEN as_of - INTERVAL 5 MINUTES AND as_of
    GROUP BY as_of, artist, track
)
SELECT as_of, position, coalesce(label, '-') AS label, coalesce(play_count, 0) AS play_count
FROM (SELECT as_of, unnest([1, 2, 3, 4, 5]) AS position FROM moments)
LEFT JOIN bars USING (as_of, position)
