SELECT coalesce(artist, 'Unknown') AS artist,
       count(*) FILTER (event_class = 'play') AS plays,
       count(*) FILTER (event_class = 'skip') AS skips,
       count(*) FILTER (event_class = 'like') AS likes,
       count(*) FILTER (event_class = 'playlist') AS playlist_adds,
       count(*) FILTER (event_class = 'purchase') AS purchases,
       skips / nullif(skips + plays, 0) AS skip_rate
FROM stored_events
GROUP BY 1
