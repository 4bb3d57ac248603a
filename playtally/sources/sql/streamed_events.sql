-- Stream records whose payload is a UTF-8 JSON object.
SELECT sequence_no, shard_id, arrived_at, doc,
       doc ->> 'timestamp' AS event_timestamp, doc ->> 'artist' AS artist, doc ->> 'track' AS track,
       doc ->> 'country' AS country, doc ->> 'event_type' AS event_type,
       try_cast(regexp_extract(doc ->> 'playcount', '^(-?\d+)(\.\d+)?$', 1) AS BIGINT) AS playcount,
       CASE WHEN regexp_full_match(
           event_timestamp,
           '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)?'
       ) THEN try_cast(event_timestamp AS TIMESTAMPTZ) END AS stamped_time
FROM (SELECT *, try_cast(try(decode(payload)) AS JSON) AS doc FROM stream_records)
WHERE json_type(doc) = 'OBJECT'
