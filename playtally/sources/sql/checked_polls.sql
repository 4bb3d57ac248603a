-- Every poll with its list of entries, and whether it is usable.
SELECT poll_id, chart_id, polled_at, http_status,
       json_extract(try_cast(body AS JSON), '$.tracks.track[*]') AS entries,
       coalesce(http_status < 400 AND len(entries) > 0, false) AS usable
FROM chart_polls
