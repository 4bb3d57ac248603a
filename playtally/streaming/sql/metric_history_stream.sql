SELECT to_timestamp(floor(epoch(measured_at) / 5) * 5) AS tick_start, count(*) AS samples,
       count(*) / 5 AS events_per_second,
       avg(CASE WHEN isfinite(latency_ms) THEN latency_ms ELSE 0 END) AS average_latency_ms,
       row_number() OVER (ORDER BY tick_start DESC) <= 15 AS shown
FROM stream_performance
WHERE measured_at IS NOT NULL
GROUP BY tick_start
