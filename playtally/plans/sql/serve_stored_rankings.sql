SELECT ranking AS folder, position::INT AS position, name, listen_count
FROM ranked_names
WHERE position <= 10
