WITH RECURSIVE heard AS (
    SELECT listener_id, artist, count(DISTINCT listener_id) OVER () AS population,
           count(*) OVER (PARTITION BY artist) AS audience
    FROM listens
    WHERE listener_id IS NOT NULL AND artist <> ''
    GROUP BY listener_id, artist
    QUALIFY audience >= greatest(10, population * 0.02)
), held AS (
    SELECT listener_id, [artist] AS artists, audience / population AS expected, population,
           audience AS listener_count
    FROM heard
    UNION ALL
    SELECT listener_id, list_append(artists, artist), expected * audience / held.population,
           held.population, count(*) OVER (PARTITION BY artists, artist) AS holders
    FROM held
    JOIN heard USING (listener_id)
    WHERE len(artists) < 4 AND artist > artists[-1]
    QUALIFY holders >= greatest(10, held.population * 0.02)
)
SELECT DISTINCT artists, listener_count, listener_count / population AS support,
       support / expected AS lift
FROM held
WHERE len(artists) > 1
