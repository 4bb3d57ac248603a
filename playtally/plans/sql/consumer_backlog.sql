WITH records AS (
    SELECT shard_id, arrived_at,
           CASE WHEN received_at IS NOT NULL THEN greatest(received_at, arrived_at) END AS delivered_at
    FROM stream_records
    LEFT JOIN (
        SELECT sequence_no, min(received_at) AS received_at FROM delivered_records GROUP BY ALL
    ) USING (sequence_no)
), minutes AS (
    SELECT *, minute_start + INTERVAL 1 MINUTE AS minute_end
    FROM (
        SELECT shard_id, unnest(generate_series(
            date_trunc('minute', min(arrived_at)),
            max(coalesce(delivered_at, arrived_at)),
            INTERVAL 1 MINUTE
        )) AS minute_start
        FROM records
        GROUP BY shard_id
    )
), states AS (
    SELECT *, arrived_at >= minute_start AND arrived_at < minute_end AS arrives,
           arrived_at < minute_end AND delivered_at >= minute_end AS waits
    FROM minutes JOIN records USING (shard_id)
)
SELECT shard_id, minute_start,
       count(*) FILTER (arrives) AS arrived,
       count(*) FILTER (delivered_at >= minute_start AND delivered_at < minute_end) AS delivered,
       count(*) FILTER (arrives AND delivered_at IS NULL) AS lost,
       count(*) FILTER (waits) AS backlog,
       coalesce(max(epoch_us(minute_end) - epoch_us(arrived_at)) FILTER (waits), 0) / 1000
           AS oldest_age_ms
FROM states
GROUP BY shard_id, minute_start
