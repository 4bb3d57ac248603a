SELECT event_id,
       CASE WHEN processed_at <> '' THEN 'processed_at'
            WHEN event_timestamp <> '' THEN 'event_timestamp' END AS time_source,
       event_time,
       replace(strftime(wall, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '')
           || CASE WHEN wall = timezone('UTC', event_time) THEN '+00:00' ELSE '+01:00' END AS dublin_time,
       wall::DATE AS dublin_day
FROM (SELECT *, timezone('Europe/Dublin', event_time) AS wall FROM stored_events)
