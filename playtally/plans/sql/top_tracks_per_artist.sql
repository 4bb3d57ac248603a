SELECT artist, row_number() OVER (PARTITION BY artist ORDER BY count(*) DESC, track)::INT AS position,
       track, count(*) AS listen_count, count(*) / sum(count(*)) OVER (PARTITION BY artist) AS share
FROM listens
WHERE artist <> '' AND track <> ''
GROUP BY artist, track
QUALIFY position <= 3
