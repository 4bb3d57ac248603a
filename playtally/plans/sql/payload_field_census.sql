WITH fields AS (
    SELECT arrived_at, unnest(json_keys(doc)) AS field_name, unnest(json_type(doc, '$.*')) AS kind
    FROM streamed_events
)
SELECT field_name,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       count(*) AS records, min(arrived_at) AS first_seen, max(arrived_at) AS last_seen
FROM fields
GROUP BY ALL
