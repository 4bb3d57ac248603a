WITH charts AS (
    SELECT date_trunc('week', timezone('Europe/Dublin', listened_at))::DATE AS week_start,
           row_number() OVER (PARTITION BY week_start ORDER BY count(*) DESC, artist)::INT AS position,
           artist, count(*) AS listen_count
    FROM listens
    WHERE listened_at IS NOT NULL AND artist <> ''
    GROUP BY week_start, artist
    QUALIFY position <= 40
)
SELECT this.*, min(past.position) FILTER (past.week_start = this.week_start - 7) AS previous_position,
       min(past.position) AS peak_position, count(*) AS weeks_on_chart,
       CASE WHEN weeks_on_chart = 1 THEN 'new'
            WHEN previous_position IS NULL THEN 'return'
            WHEN this.position < previous_position THEN 'up'
            WHEN this.position > previous_position THEN 'down'
            ELSE 'same' END AS movement
FROM charts this
JOIN charts past ON past.artist = this.artist AND past.week_start <= this.week_start
GROUP BY this.week_start, this.position, this.artist, this.listen_count
