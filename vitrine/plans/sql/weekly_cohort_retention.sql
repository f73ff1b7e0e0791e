-- Weekly buyer cohorts and their returning buyers per later week.
WITH w AS (
    SELECT DISTINCT user_id, CAST(date_trunc('week', action_time) AS DATE) AS week FROM order_actions
    WHERE action = 'create_order' AND user_id IS NOT NULL
), c AS (
    SELECT user_id, week, min(week) OVER (PARTITION BY user_id) AS cohort_week FROM w
), counts AS (
    SELECT cohort_week, CAST((week - cohort_week) / 7 AS INTEGER) AS week_offset, count(*) AS users
    FROM c GROUP BY 1, 2
)
SELECT a.cohort_week, a.week_offset, a.users, b.users AS cohort_size
FROM counts a JOIN counts b ON b.cohort_week = a.cohort_week AND b.week_offset = 0
