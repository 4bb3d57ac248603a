SELECT delivery_id, record_no, sequence_no, reason, raw_data
FROM delivered_records
WHERE reason IS NOT NULL
