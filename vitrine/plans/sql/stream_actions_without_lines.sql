-- User actions whose order had no line captured from a week before to a day after them.
SELECT DISTINCT row_id AS order_id, row_time AS action_time, captured_at
FROM capture_log a
WHERE table_name = 'user_actions' AND row_id IS NOT NULL
  AND captured_at + INTERVAL 1 DAY < (SELECT max(captured_at) FROM capture_log)
  AND NOT EXISTS (FROM capture_log l WHERE l.table_name = 'order_items' AND l.row_id = a.row_id
                  AND l.captured_at BETWEEN a.captured_at - INTERVAL 7 DAY AND a.captured_at + INTERVAL 1 DAY)
