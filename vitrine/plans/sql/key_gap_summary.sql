-- Id range, present ids, placeholders to add and rows to drop, per archive.
SELECT 'user_archive' AS table_name, max(user_id) AS max_id,
       count(DISTINCT user_id) FILTER (WHERE user_id >= 1) AS present_ids,
       greatest(max(user_id) - count(DISTINCT user_id) FILTER (WHERE user_id >= 1), 0) AS missing_ids,
       count(*) FILTER (WHERE user_id IS NULL OR user_id < 1) AS dropped_rows
FROM user_archive
UNION ALL
SELECT 'order_archive', max(order_id),
       count(DISTINCT order_id) FILTER (WHERE order_id >= 1),
       greatest(max(order_id) - count(DISTINCT order_id) FILTER (WHERE order_id >= 1), 0),
       count(*) FILTER (WHERE order_id IS NULL OR order_id < 1)
FROM order_archive
