WITH known AS (
    SELECT *, arrived_at >= (SELECT max(arrived_at) FROM stream_records) - INTERVAL 5 MINUTES AS recent
    FROM stream_records
), replayed AS (
    SELECT sequence_no
    FROM known
    WHERE recent OR shard_id NOT IN (SELECT shard_id FROM known WHERE recent)
    QUALIFY row_number() OVER (PARTITION BY shard_id ORDER BY arrived_at, sequence_no) <= 20
)
SELECT row_number() OVER (ORDER BY coalesce(event_timestamp, '') DESC, sequence_no)::INT AS position,
       sequence_no, event_timestamp, artist, track
FROM streamed_events
JOIN replayed USING (sequence_no)
QUALIFY position <= 20
