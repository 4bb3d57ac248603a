WITH rated AS (
    SELECT date_trunc('minute', measured_at) AS minute, count(*) OVER (PARTITION BY minute) AS rate,
           CASE WHEN isfinite(latency_ms) THEN latency_ms END AS latency
    FROM stream_performance
    WHERE measured_at IS NOT NULL
)
SELECT 1::BIGINT << floor(log2(rate))::INT AS rate_band, count(DISTINCT minute) AS minutes,
       count(*) AS samples, avg(latency) AS mean_latency_ms, max(latency) AS max_latency_ms
FROM rated
GROUP BY rate_band
