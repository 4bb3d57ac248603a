WITH plays AS (
    SELECT CASE WHEN json_exists(doc, 'artist') THEN artist ELSE 'Unknown' END AS artist,
           CASE WHEN json_exists(doc, 'track') THEN track ELSE 'Unknown' END AS track,
           playcount, stamped_time, (SELECT max(arrived_at) FROM stream_records) AS as_of
    FROM streamed_events
)
SELECT artist, track, sum(coalesce(playcount, 0))::BIGINT AS play_count,
       row_number() OVER (ORDER BY play_count DESC, artist, track) AS position, as_of
FROM plays
WHERE stamped_time BETWEEN as_of - INTERVAL 15 MINUTES AND as_of
GROUP BY artist, track, as_of
