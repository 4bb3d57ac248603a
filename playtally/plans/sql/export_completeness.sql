SELECT listen_day, (export_day - listen_day)::INT AS nights, count(*) AS listen_count,
       sum(count(*)) OVER (PARTITION BY listen_day ORDER BY export_day)
           / sum(count(*)) OVER (PARTITION BY listen_day) AS known_share
FROM (SELECT listened_at::DATE AS listen_day, export_day FROM listens)
WHERE listen_day >= DATE '2000-01-01'
GROUP BY listen_day, export_day
