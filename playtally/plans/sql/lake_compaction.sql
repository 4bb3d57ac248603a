SELECT * EXCLUDE (modified_at)
FROM archived_events
