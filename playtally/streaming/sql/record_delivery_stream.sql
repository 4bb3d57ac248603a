SELECT record.sequence_no, delivery_id, shard_id,
       (epoch_us(received_at) - epoch_us(arrived_at)) / 1000 AS lag_ms
FROM stream_records record
LEFT JOIN (SELECT DISTINCT sequence_no, delivery_id, received_at FROM delivered_records) delivered
       ON delivered.sequence_no = record.sequence_no
      AND received_at BETWEEN arrived_at AND arrived_at + INTERVAL 10 MINUTES
