WITH measured AS (
    SELECT shard_id, floor(epoch(measured_at) / 300) AS slot, latency_ms
    FROM stream_performance
    WHERE measured_at IS NOT NULL AND isfinite(latency_ms)
), normals AS (
    SELECT shard_id, list(latency_ms ORDER BY latency_ms)[(count(*) + 1) // 2] AS normal_ms
    FROM measured
    GROUP BY shard_id
), slow AS (
    SELECT shard_id, slot, normal_ms, count(*) AS n,
           list(latency_ms ORDER BY latency_ms)[(count(*) + 1) // 2] AS median_ms,
           slot - row_number() OVER (PARTITION BY shard_id ORDER BY slot) AS incident
    FROM measured
    JOIN normals USING (shard_id)
    GROUP BY shard_id, slot, normal_ms
    HAVING median_ms > 3 * normal_ms
)
SELECT shard_id, to_timestamp(min(slot) * 300) AS started_at,
       to_timestamp(max(slot) * 300 + 300) AS ended_at, sum(n)::BIGINT AS samples,
       max(median_ms) AS worst_median_ms, normal_ms
FROM slow
GROUP BY shard_id, incident, normal_ms
