-- The three rankings of the listen history.
SELECT ranking, nullif(title, '') AS name, count(*) AS listen_count,
       row_number() OVER (PARTITION BY ranking ORDER BY listen_count DESC, name) AS position,
       min(export_day) AS first_export, max(export_day) AS last_export
FROM (
    SELECT unnest(['top-artists', 'top-tracks', 'top-albums']) AS ranking,
           unnest([artist, track, album]) AS title, export_day
    FROM listens
)
GROUP BY ranking, name
