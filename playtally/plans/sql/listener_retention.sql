WITH weeks AS (
    SELECT listener_id, date_trunc('week', timezone('Europe/Dublin', listened_at))::DATE AS week,
           min(week) OVER (PARTITION BY listener_id) AS cohort_week
    FROM listens
    WHERE listener_id IS NOT NULL AND listened_at >= TIMESTAMPTZ '2000-01-01 00:00:00Z'
), cohorts AS (
    SELECT cohort_week, count(DISTINCT listener_id) AS cohort_size FROM weeks GROUP BY cohort_week
)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS week_offset,
       count(DISTINCT listener_id) AS active_listeners, cohort_size,
       active_listeners / cohort_size AS retention
FROM weeks
JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, week_offset, cohort_size
