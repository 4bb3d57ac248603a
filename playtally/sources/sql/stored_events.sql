-- Stored events with their time texts read as instants.
SELECT * EXCLUDE (times), times[1] AS processed_time, times[2] AS stamped_time,
       CASE WHEN processed_at <> '' THEN times[1] ELSE times[2] END AS event_time,
       CASE WHEN contains(event_type, 'Skip') THEN 'skip'
            WHEN contains(event_type, 'Like') THEN 'like'
            WHEN contains(event_type, 'Playlist') THEN 'playlist'
            WHEN contains(event_type, 'Purchase') THEN 'purchase'
            ELSE 'play' END AS event_class
FROM (
    SELECT *, list_transform([processed_at, event_timestamp], lambda text:
        CASE WHEN regexp_full_match(
            text, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)?'
        ) THEN try_cast(text AS TIMESTAMPTZ) END) AS times
    FROM music_events
)
