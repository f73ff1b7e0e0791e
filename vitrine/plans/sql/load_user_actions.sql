-- The action target: one row per (order, minute).
WITH actions_target AS (
    SELECT user_id, order_id, action AS user_action, action_time, CAST(CAST(action_time AS DATE) + 1 AS TIMESTAMP) AS insertion_ts
    FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id, action_time
                                     ORDER BY action DESC NULLS LAST, user_id DESC NULLS LAST) AS rn
        FROM order_actions WHERE action_time IS NOT NULL
    ) WHERE rn = 1
)
SELECT * FROM actions_target
