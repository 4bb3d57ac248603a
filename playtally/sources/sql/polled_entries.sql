-- One row per entry of a usable poll.
SELECT poll_id, position::INT AS position, chart_id, polled_at,
       entry ->> 'name' AS track, entry ->> '$.artist.name' AS artist,
       try_cast(trim(regexp_extract(entry -> 'listeners', '^(-?\d+|"\d+")$'), '"') AS BIGINT) AS listeners,
       try_cast(trim(regexp_extract(entry -> 'playcount', '^(-?\d+|"\d+")$'), '"') AS BIGINT) AS playcount,
       try_cast(trim(regexp_extract(entry -> 'duration', '^(-?\d+|"\d+")$'), '"') AS BIGINT) AS duration,
       entry ->> 'url' AS url,
       coalesce(json_type(entry, 'name') = 'VARCHAR'
                AND json_type(entry, '$.artist.name') = 'VARCHAR', false) AS is_song,
       is_song AND listeners IS NOT NULL AND playcount IS NOT NULL AS is_complete
FROM (
    SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS position
    FROM checked_polls
    WHERE usable
)
