-- Orders created per day and how many were cancelled at any time.
WITH created AS (
    SELECT DISTINCT CAST(action_time AS DATE) AS day, order_id FROM order_actions
    WHERE action = 'create_order' AND order_id IS NOT NULL
), cancels AS (
    SELECT DISTINCT order_id FROM order_actions WHERE action = 'cancel_order' AND order_id IS NOT NULL
)
SELECT day, count(*) AS created, count(c.order_id) AS cancelled, count(c.order_id) / count(*) AS rate
FROM created LEFT JOIN cancels c USING (order_id) GROUP BY day
