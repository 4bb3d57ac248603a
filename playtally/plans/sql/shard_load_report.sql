WITH sized AS (
    SELECT shard_id, to_timestamp(floor(epoch(arrived_at) / 3600) * 3600) AS hour_start, partition_key,
           octet_length(payload) AS bytes,
           count(*) OVER (PARTITION BY hour_start) AS of_hour,
           count(*) OVER (PARTITION BY hour_start, shard_id, partition_key) AS of_key
    FROM stream_records
)
SELECT shard_id, hour_start, count(*) AS records, sum(bytes)::BIGINT AS payload_bytes,
       count(DISTINCT partition_key) AS key_count,
       first(partition_key ORDER BY of_key DESC, partition_key) AS top_key,
       max(of_key) / count(*) AS top_key_share, count(*) / max(of_hour) AS hour_share
FROM sized
GROUP BY shard_id, hour_start
