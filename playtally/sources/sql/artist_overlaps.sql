-- Every ordered pair of artists with a listener in common.
WITH heard AS (
    SELECT listener_id, artist, count(*) OVER (PARTITION BY artist) AS audience
    FROM listens
    WHERE listener_id IS NOT NULL AND artist <> ''
    GROUP BY listener_id, artist
)
SELECT a.artist, b.artist AS other, count(*) AS shared,
       shared / (a.audience + b.audience - shared) AS similarity
FROM heard a
JOIN heard b ON a.listener_id = b.listener_id AND a.artist <> b.artist
GROUP BY a.artist, b.artist, a.audience, b.audience
