WITH polls AS (
    SELECT *, count(*) FILTER (usable) OVER polling AS successes,
           min(polled_at) FILTER (usable) OVER (
               polling ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING
           ) AS recovered_at
    FROM checked_polls
    WINDOW polling AS (PARTITION BY chart_id ORDER BY polled_at, poll_id)
)
SELECT first(poll_id ORDER BY polled_at, poll_id) AS first_poll_id, chart_id,
       min(polled_at) AS started_at, recovered_at, count(*) AS failed_polls,
       count(*) - count(http_status) AS timeouts
FROM polls
WHERE NOT usable
GROUP BY chart_id, successes, recovered_at
