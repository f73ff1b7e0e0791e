-- Orders placed and cancelled, first and last order time, per user.
SELECT user_id,
       count(DISTINCT order_id) FILTER (WHERE action = 'create_order') AS orders,
       count(DISTINCT order_id) FILTER (WHERE action = 'cancel_order') AS cancels,
       min(action_time) FILTER (WHERE action = 'create_order') AS first_order,
       max(action_time) FILTER (WHERE action = 'create_order') AS last_order
FROM order_actions
WHERE action IN ('create_order', 'cancel_order') AND user_id IS NOT NULL
GROUP BY user_id
