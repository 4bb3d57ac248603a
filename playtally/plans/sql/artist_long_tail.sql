WITH ranked AS (
    SELECT artist, count(*) AS listen_count, row_number() OVER ranking AS position,
           sum(count(*)) OVER ranking AS so_far, sum(count(*)) OVER () AS total
    FROM listens
    WHERE artist <> ''
    GROUP BY artist
    WINDOW ranking AS (ORDER BY count(*) DESC, artist)
)
SELECT artist, listen_count, position, so_far / total AS cumulative_share,
       CASE WHEN so_far - listen_count < total * 0.5 THEN 'head'
            WHEN so_far - listen_count < total * 0.8 THEN 'middle'
            ELSE 'tail' END AS tier
FROM ranked
