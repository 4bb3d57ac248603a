SELECT row_number() OVER (ORDER BY sum(playcount) DESC, artist)::INT AS position, artist,
       sum(playcount)::BIGINT AS total_playcount
FROM archived_events
GROUP BY artist
QUALIFY position <= 10
