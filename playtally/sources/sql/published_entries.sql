-- The entries before the first bad one of their poll.
SELECT *
FROM polled_entries
QUALIFY bool_and(is_complete) OVER (PARTITION BY poll_id ORDER BY position)
