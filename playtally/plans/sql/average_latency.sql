SELECT coalesce(round(sum(latency_ms) FILTER (isfinite(latency_ms)) / count(*), 2), 0)
           AS average_latency_ms,
       count(*) AS samples
FROM stream_performance
