SELECT sequence_no, shard_id, arrived_at,
       CASE WHEN sequence_no IN (SELECT sequence_no FROM delivered_records)
            THEN 'damaged' ELSE 'undelivered' END AS cause,
       artist, track, playcount
FROM streamed_events
ANTI JOIN (SELECT sequence_no FROM delivered_records WHERE reason IS NULL) USING (sequence_no)
