-- Rows staged by the run at 2022-09-15 per table.
SELECT 'users' AS table_name, CAST(20220915 AS INTEGER) AS insertion_day, count(*) AS rows FROM user_updates WHERE update_ts < TIMESTAMP '2022-09-15 00:00:00' AND update_ts >= TIMESTAMP '2022-09-14 00:00:00'
UNION ALL
SELECT 'orders' AS table_name, CAST(20220915 AS INTEGER) AS insertion_day, count(*) AS rows FROM order_headers WHERE creation_time < TIMESTAMP '2022-09-15 00:00:00' AND creation_time >= TIMESTAMP '2022-09-14 00:00:00'
UNION ALL
SELECT 'order_items' AS table_name, CAST(20220915 AS INTEGER) AS insertion_day, count(*) AS rows FROM order_lines WHERE creation_time < TIMESTAMP '2022-09-15 00:00:00' AND creation_time >= TIMESTAMP '2022-09-14 00:00:00'
UNION ALL
SELECT 'user_actions' AS table_name, CAST(20220915 AS INTEGER) AS insertion_day, count(*) AS rows FROM order_actions WHERE action_time < TIMESTAMP '2022-09-15 00:00:00' AND action_time >= TIMESTAMP '2022-09-14 00:00:00'
UNION ALL
SELECT 'products' AS table_name, CAST(20220915 AS INTEGER) AS insertion_day, count(*) AS rows FROM price_updates WHERE update_ts < TIMESTAMP '2022-09-15 00:00:00' AND update_ts >= TIMESTAMP '2022-09-14 00:00:00'
