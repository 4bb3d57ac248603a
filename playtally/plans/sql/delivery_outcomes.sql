WITH sightings AS (
    SELECT delivery_id, record_no, reason, sequence_no IS NOT NULL AND row_number() OVER (
               PARTITION BY sequence_no ORDER BY received_at, delivery_id, record_no
           ) > 1 AS repeated
    FROM delivered_records
)
SELECT delivery_id, CASE WHEN count(record_no) = 0 THEN 400 ELSE 200 END AS status_code,
       count(record_no) AS record_count, count(record_no) - count(reason) AS valid_records,
       count(reason) AS skipped_records, count(*) FILTER (repeated) AS redelivered_records
FROM deliveries
LEFT JOIN sightings USING (delivery_id)
GROUP BY delivery_id
