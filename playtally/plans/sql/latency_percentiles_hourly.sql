WITH hours AS (
    SELECT shard_id, to_timestamp(floor(epoch(measured_at) / 3600) * 3600) AS hour_start,
           count(*) AS samples, list(latency_ms ORDER BY latency_ms) AS ascending
    FROM stream_performance
    WHERE measured_at IS NOT NULL AND isfinite(latency_ms)
    GROUP BY ALL
)
SELECT shard_id, hour_start, samples, ascending[(50 * samples + 99) // 100] AS p50_ms,
       ascending[(95 * samples + 99) // 100] AS p95_ms,
       ascending[(99 * samples + 99) // 100] AS p99_ms, ascending[samples] AS max_ms
FROM hours
