-- Rows, distinct rows and NULL-key rows per table and batch.
SELECT 'users' AS table_name,
       CASE WHEN update_ts IS NULL THEN NULL ELSE CAST(CAST(update_ts AS DATE) + 1 AS TIMESTAMP) END AS insertion_ts,
       CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows,
       CAST(sum(CASE WHEN user_id IS NULL THEN n ELSE 0 END) AS BIGINT) AS null_keys
FROM (SELECT *, count(*) AS n FROM user_updates GROUP BY ALL)
GROUP BY 2
UNION ALL
SELECT 'orders' AS table_name,
       CASE WHEN creation_time IS NULL THEN NULL ELSE CAST(CAST(creation_time AS DATE) + 1 AS TIMESTAMP) END AS insertion_ts,
       CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows,
       CAST(sum(CASE WHEN order_id IS NULL THEN n ELSE 0 END) AS BIGINT) AS null_keys
FROM (SELECT *, count(*) AS n FROM order_headers GROUP BY ALL)
GROUP BY 2
UNION ALL
SELECT 'order_items' AS table_name,
       CASE WHEN creation_time IS NULL THEN NULL ELSE CAST(CAST(creation_time AS DATE) + 1 AS TIMESTAMP) END AS insertion_ts,
       CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows,
       CAST(sum(CASE WHEN order_id IS NULL THEN n ELSE 0 END) AS BIGINT) AS null_keys
FROM (SELECT *, count(*) AS n FROM order_lines GROUP BY ALL)
GROUP BY 2
UNION ALL
SELECT 'user_actions' AS table_name,
       CASE WHEN action_time IS NULL THEN NULL ELSE CAST(CAST(action_time AS DATE) + 1 AS TIMESTAMP) END AS insertion_ts,
       CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows,
       CAST(sum(CASE WHEN user_id IS NULL THEN n ELSE 0 END) AS BIGINT) AS null_keys
FROM (SELECT *, count(*) AS n FROM order_actions GROUP BY ALL)
GROUP BY 2
UNION ALL
SELECT 'products' AS table_name,
       CASE WHEN update_ts IS NULL THEN NULL ELSE CAST(CAST(update_ts AS DATE) + 1 AS TIMESTAMP) END AS insertion_ts,
       CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows,
       CAST(sum(CASE WHEN product_id IS NULL THEN n ELSE 0 END) AS BIGINT) AS null_keys
FROM (SELECT *, count(*) AS n FROM price_updates GROUP BY ALL)
GROUP BY 2
