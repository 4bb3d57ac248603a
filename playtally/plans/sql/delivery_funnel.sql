SELECT date_trunc('hour', r.arrived_at) AS hour_start, count(*) AS records,
       count(e.sequence_no) AS valid,
       count(*) FILTER (e.sequence_no IS NOT NULL AND intact > 0) AS consumed,
       count(*) FILTER (e.sequence_no IS NOT NULL AND intact = 0) AS damaged,
       count(*) FILTER (e.sequence_no IS NOT NULL AND intact IS NULL) AS undelivered,
       count(*) FILTER (e.sequence_no IS NOT NULL AND intact > 1) AS repeated,
       (damaged + undelivered) / nullif(valid, 0) AS loss_rate
FROM stream_records r
LEFT JOIN streamed_events e ON e.sequence_no = r.sequence_no
LEFT JOIN (
    SELECT sequence_no, count(*) FILTER (reason IS NULL) AS intact
    FROM delivered_records
    GROUP BY sequence_no
) d ON d.sequence_no = r.sequence_no
GROUP BY hour_start
