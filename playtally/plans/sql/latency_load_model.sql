SELECT shard_id, count(*) AS samples,
       CASE WHEN count(DISTINCT rate) > 1 THEN regr_intercept(latency_ms, rate) END AS intercept_ms,
       CASE WHEN count(DISTINCT rate) > 1 THEN regr_slope(latency_ms, rate) END AS slope_ms,
       CASE WHEN count(DISTINCT rate) > 1 AND count(DISTINCT latency_ms) > 1
            THEN regr_r2(latency_ms, rate) END AS r_squared
FROM (
    SELECT *, count(*) OVER (PARTITION BY date_trunc('minute', measured_at)) AS rate
    FROM stream_performance
    WHERE measured_at IS NOT NULL
)
WHERE shard_id IS NOT NULL AND isfinite(latency_ms)
GROUP BY shard_id
