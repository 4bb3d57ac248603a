WITH lake AS (
    SELECT DISTINCT ON (event_id) *, count(*) OVER (PARTITION BY event_id) AS copies
    FROM archived_events
    WHERE event_id <> ''
    ORDER BY modified_at DESC, object_path DESC
), compared AS (
    SELECT event_id, copies, list_filter([
               CASE WHEN store.artist IS DISTINCT FROM lake.artist THEN 'artist' END,
               CASE WHEN store.track IS DISTINCT FROM lake.track THEN 'track' END,
               CASE WHEN store.playcount IS DISTINCT FROM lake.playcount THEN 'playcount' END
           ], lambda name: name IS NOT NULL) AS differing_fields
    FROM music_events store
    JOIN lake USING (event_id)
)
SELECT event_id, CASE WHEN differing_fields = [] THEN 'same' ELSE 'different' END AS status,
       differing_fields, copies AS lake_copies
FROM compared
UNION ALL
SELECT event_id, 'store_only', [], 0 FROM music_events ANTI JOIN lake USING (event_id)
UNION ALL
SELECT event_id, 'lake_only', [], copies FROM lake ANTI JOIN music_events USING (event_id)
