WITH known AS (
    SELECT *, arrived_at >= TIMESTAMPTZ '2026-10-26 20:55:00Z' AS recent
    FROM stream_records
    WHERE arrived_at <= TIMESTAMPTZ '2026-10-26 21:00:00Z'
    QUALIFY recent = bool_or(recent) OVER (PARTITION BY shard_id)
), replayed AS (
    SELECT sequence_no
    FROM known
    QUALIFY row_number() OVER (PARTITION BY shard_id ORDER BY arrived_at, sequence_no) <= 20
)
SELECT row_number() OVER (ORDER BY coalesce(event_timestamp, '') DESC, sequence_no)::INT AS position,
       sequence_no, shard_id, event_timestamp, artist, track, playcount
FROM streamed_events
JOIN replayed USING (sequence_no)
QUALIFY position <= 20
