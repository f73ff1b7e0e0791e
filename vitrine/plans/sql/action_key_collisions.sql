-- (order, minute) keys held by two or more different actions.
SELECT order_id, action_time, count(*) AS variants, list_sort(list(DISTINCT action)) AS actions
FROM (SELECT DISTINCT * FROM order_actions)
GROUP BY order_id, action_time HAVING count(*) >= 2
