-- The archive's .json files that hold a JSON object.
SELECT object_path, modified_at,
       try_strptime(regexp_extract(object_path, '\d{4}/\d\d/\d\d'), '%Y/%m/%d')::DATE AS lake_day,
       doc ->> 'event_id' AS event_id, doc ->> 'timestamp' AS event_timestamp,
       doc ->> 'processed_at' AS processed_at, doc ->> 'artist' AS artist, doc ->> 'track' AS track,
       try_cast(regexp_extract(doc ->> 'listeners', '^(-?\d+)(\.\d+)?$', 1) AS BIGINT) AS listeners,
       try_cast(regexp_extract(doc ->> 'playcount', '^(-?\d+)(\.\d+)?$', 1) AS BIGINT) AS playcount,
       try_cast(regexp_extract(doc ->> 'latency_ms', '^-?\d+(\.\d+)?$') AS DOUBLE) AS latency_ms,
       doc ->> 'country' AS country, doc ->> 'event_type' AS event_type
FROM (SELECT *, try_cast(body AS JSON) AS doc FROM lake_objects)
WHERE ends_with(object_path, '.json') AND json_type(doc) = 'OBJECT'
