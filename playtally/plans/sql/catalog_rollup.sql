SELECT CASE grouping(artist, album, track)
           WHEN 0 THEN 'track' WHEN 1 THEN 'album' WHEN 3 THEN 'artist' ELSE 'total' END AS level,
       artist, album, track, count(*) AS listen_count, count(DISTINCT listener_id) AS listener_count
FROM (
    SELECT nullif(artist, '') AS artist, nullif(album, '') AS album, nullif(track, '') AS track,
           listener_id
    FROM listens
)
GROUP BY ROLLUP (artist, album, track)
