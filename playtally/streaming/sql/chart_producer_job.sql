SELECT poll_id, position, artist AS partition_key,
       replace(strftime(wall, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '')
           || CASE WHEN wall = timezone('UTC', polled_at) THEN '+00:00' ELSE '+01:00' END
           AS event_timestamp,
       artist, track, listeners, playcount, epoch_us(polled_at) / 1e6 AS sent_time
FROM (SELECT *, timezone('Europe/Dublin', polled_at) AS wall FROM published_entries)
