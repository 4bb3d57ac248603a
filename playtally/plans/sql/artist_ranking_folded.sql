WITH spellings AS (
    SELECT artist, count(*) AS uses,
           trim(regexp_replace(lower(nfc_normalize(artist)), '[ \t\r\n]+', ' ', 'g'), ' ') AS artist_key
    FROM listens
    GROUP BY artist
)
SELECT artist_key, first(artist ORDER BY uses DESC, artist) AS display_name,
       sum(uses)::BIGINT AS listen_count, count(*) AS spellings,
       row_number() OVER (ORDER BY listen_count DESC, artist_key) AS position
FROM spellings
WHERE artist_key <> ''
GROUP BY artist_key
