-- Holds when all records come in one batch. Otherwise another copy's sequence_no may be kept.
SELECT sequence_no, event_timestamp, artist, track, country, event_type
FROM streamed_events
QUALIFY coalesce(event_timestamp, '') = '' OR row_number() OVER (
    PARTITION BY event_timestamp, artist, track, country, event_type ORDER BY sequence_no
) = 1
