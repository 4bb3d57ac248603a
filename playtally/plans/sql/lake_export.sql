SELECT event_id, coalesce(strftime(timezone('UTC', event_time), '%Y/%m/%d'), 'undated') AS folder,
       artist, track, playcount, latency_ms
FROM stored_events
