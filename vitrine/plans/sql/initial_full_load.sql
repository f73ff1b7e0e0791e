-- Rows staged by a first full load at 2022-09-15 per table.
SELECT 'users' AS table_name, count(*) AS rows FROM user_updates WHERE update_ts < TIMESTAMP '2022-09-15 00:00:00'
UNION ALL
SELECT 'orders' AS table_name, count(*) AS rows FROM order_headers WHERE creation_time < TIMESTAMP '2022-09-15 00:00:00'
UNION ALL
SELECT 'order_items' AS table_name, count(*) AS rows FROM order_lines WHERE creation_time < TIMESTAMP '2022-09-15 00:00:00'
UNION ALL
SELECT 'user_actions' AS table_name, count(*) AS rows FROM order_actions WHERE action_time < TIMESTAMP '2022-09-15 00:00:00'
UNION ALL
SELECT 'products' AS table_name, count(*) AS rows FROM price_updates WHERE update_ts < TIMESTAMP '2022-09-15 00:00:00'
