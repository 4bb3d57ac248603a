SELECT lake_day, artist, count(*) AS event_count, count(DISTINCT track) AS track_count,
       sum(coalesce(playcount, 0))::BIGINT AS total_playcount
FROM archived_events
WHERE lake_day BETWEEN '2026-10-17' AND '2026-10-23'
GROUP BY lake_day, artist
