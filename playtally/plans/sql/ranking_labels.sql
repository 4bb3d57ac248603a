SELECT chart, position::INT AS position, name,
       CASE WHEN chart = 'artists' OR name IS NULL THEN name
            WHEN chart = 'tracks' AND length(plain) > 15 THEN left(plain, 13) || '...'
            WHEN chart = 'albums' AND length(plain) > 18 THEN left(plain, 15) || '...'
            ELSE plain END AS label,
       listen_count
FROM (SELECT *, ranking[5:] AS chart, split_part(name, ' (', 1) AS plain FROM ranked_names)
WHERE position <= CASE WHEN chart = 'albums' THEN 7 ELSE 10 END
