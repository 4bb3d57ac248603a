WITH puts AS (
    SELECT DISTINCT ON (event_id) *
    FROM archived_events
    WHERE event_id <> ''
    ORDER BY modified_at DESC, object_path DESC
)
SELECT event_id, 'kept' AS outcome, processed_at, artist, track, country, playcount
FROM music_events
ANTI JOIN puts USING (event_id)
UNION ALL
SELECT event_id,
       CASE WHEN event_id IN (SELECT event_id FROM music_events) THEN 'replaced' ELSE 'inserted' END,
       processed_at, artist, track, country, playcount
FROM puts
