-- Every delivered record, with the reason for skipping it if there is one.
SELECT delivery_id, record_no::INT AS record_no, received_at,
       record.kinesis.sequence_no AS sequence_no, record.kinesis.data AS raw_data,
       try(from_base64(regexp_replace(raw_data, '[^A-Za-z0-9+/=]', '', 'g'))) AS payload,
       try_cast(try(decode(payload)) AS JSON) AS doc,
       CASE WHEN raw_data IS NULL THEN 'no_data'
            WHEN payload IS NULL THEN 'bad_base64'
            WHEN try(decode(payload)) IS NULL THEN 'bad_utf8'
            WHEN doc IS NULL THEN 'bad_json'
            WHEN json_type(doc) <> 'OBJECT' THEN 'not_object' END AS reason
FROM (
    SELECT delivery_id, received_at, unnest(records) AS record,
           generate_subscripts(records, 1) AS record_no
    FROM deliveries
)
