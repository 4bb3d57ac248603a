SELECT row_number() OVER (ORDER BY sum(playcount) DESC, music_events.artist)::INT AS position,
       coalesce(artist, '') AS artist, coalesce(sum(playcount)::TEXT, '') AS total_playcount
FROM music_events
GROUP BY music_events.artist
QUALIFY position <= 10
