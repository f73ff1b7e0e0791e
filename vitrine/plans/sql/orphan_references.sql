-- Lines and actions pointing at unknown orders, products or users.
SELECT 'line_order' AS rule, order_id AS value, count(*) AS rows FROM order_lines l
WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM order_headers h WHERE h.order_id = l.order_id)
GROUP BY order_id
UNION ALL
SELECT 'line_product', product_id, count(*) FROM order_lines l
WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM product_catalog p WHERE p.product_id = l.product_id)
GROUP BY product_id
UNION ALL
SELECT 'action_user', user_id, count(*) FROM order_actions a
WHERE user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM user_updates u WHERE u.user_id = a.user_id)
GROUP BY user_id
UNION ALL
SELECT 'action_order', order_id, count(*) FROM order_actions a
WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM order_headers h WHERE h.order_id = a.order_id)
GROUP BY order_id
