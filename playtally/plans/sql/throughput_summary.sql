WITH arrivals AS (
    SELECT date_trunc('minute', arrived_at) AS minute, sequence_no FROM stream_records
), series AS (
    SELECT minute, count(sequence_no) AS records
    FROM (
        SELECT unnest(generate_series(min(minute), max(minute), INTERVAL 1 MINUTE)) AS minute
        FROM arrivals
    )
    LEFT JOIN arrivals USING (minute)
    GROUP BY minute
)
SELECT count(*) AS points, coalesce(max(records), 0) AS peak_per_minute,
       first(minute ORDER BY records DESC, minute) AS peak_minute,
       coalesce(round(avg(records)), 0)::BIGINT AS mean_per_minute
FROM series
