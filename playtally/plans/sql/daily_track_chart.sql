SELECT timezone('Europe/Dublin', listened_at)::DATE AS chart_day,
       row_number() OVER (
           PARTITION BY chart_day ORDER BY count(*) DESC, count(DISTINCT listener_id) DESC, artist, track
       )::INT AS position,
       artist, track, count(*) AS listen_count, count(DISTINCT listener_id) AS listener_count
FROM listens
WHERE listened_at IS NOT NULL AND artist <> '' AND track <> ''
GROUP BY chart_day, artist, track
QUALIFY position <= 10
