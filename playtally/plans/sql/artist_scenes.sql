WITH RECURSIVE links AS (
    SELECT artist, other FROM artist_overlaps WHERE shared >= 3 AND similarity >= 0.25
), reach AS (
    SELECT artist, artist AS origin FROM listens WHERE listener_id IS NOT NULL AND artist <> ''
    UNION
    SELECT other, origin FROM reach JOIN links USING (artist) WHERE origin < other
)
SELECT artist, min(origin) AS scene, count(*) OVER (PARTITION BY scene) AS scene_size
FROM reach
GROUP BY artist
