WITH counts AS (SELECT nullif(artist, '') AS artist, count(*) AS listen_count FROM listens GROUP BY 1)
SELECT 'top_five' AS shortlist,
       row_number() OVER (ORDER BY listen_count DESC, artist)::INT AS position, *
FROM counts QUALIFY position <= 5
UNION ALL
SELECT 'named_top_ten', row_number() OVER (ORDER BY listen_count DESC, artist)::INT AS position, *
FROM counts WHERE artist IS NOT NULL QUALIFY position <= 10
UNION ALL
SELECT 'named_first_five', row_number() OVER (ORDER BY artist)::INT AS position, *
FROM counts WHERE artist IS NOT NULL QUALIFY position <= 5
