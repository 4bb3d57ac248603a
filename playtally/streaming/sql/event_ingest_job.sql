WITH last_valid AS (
    SELECT *,
           try_cast(regexp_extract(doc ->> 'sent_time', '^-?\d+(\.\d+)?$') AS DECIMAL(22, 9)) AS sent
    FROM delivered_records
    WHERE reason IS NULL
    QUALIFY sequence_no IS NULL OR row_number() OVER (
        PARTITION BY sequence_no ORDER BY received_at DESC, delivery_id DESC, record_no DESC
    ) = 1
)
SELECT delivery_id, record_no, sequence_no,
       coalesce('seq-' || sequence_no, 'call-' || delivery_id || '-' || record_no) AS event_id,
       received_at AS processed_at, timezone('UTC', received_at)::DATE AS lake_day,
       doc ->> 'timestamp' AS event_timestamp, doc ->> 'artist' AS artist, doc ->> 'track' AS track,
       try_cast(regexp_extract(doc ->> 'listeners', '^(-?\d+)(\.\d+)?$', 1) AS BIGINT) AS listeners,
       try_cast(regexp_extract(doc ->> 'playcount', '^(-?\d+)(\.\d+)?$', 1) AS BIGINT) AS playcount,
       round(epoch_us(received_at) * 0.001 - sent * 1000, 2)::DOUBLE AS latency_ms
FROM last_valid
