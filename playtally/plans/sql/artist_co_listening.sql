SELECT artist,
       row_number() OVER (PARTITION BY artist ORDER BY similarity DESC, shared DESC, other)::INT AS position,
       other AS similar_artist, shared AS shared_listeners, similarity
FROM artist_overlaps
WHERE shared >= 3
QUALIFY position <= 5
