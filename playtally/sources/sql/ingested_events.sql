-- The events that the consumer keeps: the last valid record of each sequence number.
SELECT delivery_id, record_no, received_at, doc ->> 'artist' AS artist, doc ->> 'track' AS track,
       try_cast(regexp_extract(doc ->> 'playcount', '^(-?\d+)(\.\d+)?$', 1) AS BIGINT) AS playcount
FROM delivered_records
WHERE reason IS NULL
QUALIFY sequence_no IS NULL OR row_number() OVER (
    PARTITION BY sequence_no ORDER BY received_at DESC, delivery_id DESC, record_no DESC
) = 1
