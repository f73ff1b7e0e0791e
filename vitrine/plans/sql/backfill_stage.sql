-- Rows staged per table and run day by the 2022-08-02 .. 2022-11-01 backfill.
SELECT 'users' AS table_name, CAST(strftime(CAST(update_ts AS DATE) + 1, '%Y%m%d') AS INTEGER) AS insertion_day, count(*) AS rows FROM user_updates
WHERE update_ts >= TIMESTAMP '2022-08-01 00:00:00' AND update_ts < TIMESTAMP '2022-11-01 00:00:00' GROUP BY 2
UNION ALL
SELECT 'orders' AS table_name, CAST(strftime(CAST(creation_time AS DATE) + 1, '%Y%m%d') AS INTEGER) AS insertion_day, count(*) AS rows FROM order_headers
WHERE creation_time >= TIMESTAMP '2022-08-01 00:00:00' AND creation_time < TIMESTAMP '2022-11-01 00:00:00' GROUP BY 2
UNION ALL
SELECT 'order_items' AS table_name, CAST(strftime(CAST(creation_time AS DATE) + 1, '%Y%m%d') AS INTEGER) AS insertion_day, count(*) AS rows FROM order_lines
WHERE creation_time >= TIMESTAMP '2022-08-01 00:00:00' AND creation_time < TIMESTAMP '2022-11-01 00:00:00' GROUP BY 2
UNION ALL
SELECT 'user_actions' AS table_name, CAST(strftime(CAST(action_time AS DATE) + 1, '%Y%m%d') AS INTEGER) AS insertion_day, count(*) AS rows FROM order_actions
WHERE action_time >= TIMESTAMP '2022-08-01 00:00:00' AND action_time < TIMESTAMP '2022-11-01 00:00:00' GROUP BY 2
UNION ALL
SELECT 'products' AS table_name, CAST(strftime(CAST(update_ts AS DATE) + 1, '%Y%m%d') AS INTEGER) AS insertion_day, count(*) AS rows FROM price_updates
WHERE update_ts >= TIMESTAMP '2022-08-01 00:00:00' AND update_ts < TIMESTAMP '2022-11-01 00:00:00' GROUP BY 2
