SELECT shard_id,
       CASE WHEN delay IS NULL THEN 'no_time'
            WHEN delay < 0 THEN 'ahead'
            WHEN delay <= 5 THEN 'within_5s'
            WHEN delay <= 300 THEN 'within_5m'
            WHEN delay <= 900 THEN 'within_15m'
            WHEN delay <= 3600 THEN 'within_1h'
            ELSE 'later' END AS lateness,
       count(*) AS records, count(*) / sum(count(*)) OVER (PARTITION BY shard_id) AS share,
       max(delay) AS max_delay_seconds
FROM (
    SELECT shard_id, (epoch_us(arrived_at) - epoch_us(stamped_time)) / 1e6 AS delay
    FROM streamed_events
)
GROUP BY shard_id, lateness
