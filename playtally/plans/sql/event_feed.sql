SELECT event_id,
       coalesce(strftime(timezone('Europe/Dublin', stamped_time), '%H:%M:%S'), '--:--:--') AS clock,
       coalesce(artist, '') AS artist, coalesce(track, '') AS track,
       coalesce(nullif(country, ''), 'Global') AS country,
       coalesce(nullif(event_type, ''), 'Stream Play') AS event_type, event_class
FROM stored_events
