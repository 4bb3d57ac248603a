SELECT artist, count(*) AS event_count, sum(coalesce(playcount, 0))::BIGINT AS total_playcount,
       max(arrived_at) AS last_arrived_at, last(track ORDER BY arrived_at, sequence_no) AS last_track
FROM streamed_events
GROUP BY artist
