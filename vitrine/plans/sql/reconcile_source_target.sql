-- Users and orders in which the source and what the daily runs loaded differ.
WITH log AS (
    SELECT table_name, row_id, row_time, captured_at, captured_at <= CAST(row_time AS DATE) + INTERVAL 1 DAY AS in_time
    FROM capture_log WHERE row_time IS NOT NULL
), source_users AS (
    SELECT * FROM user_updates WHERE update_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY update_ts DESC, reg_date DESC NULLS LAST,
                                            birth_date DESC NULLS LAST, gender DESC NULLS LAST) = 1
), target_users AS (
    SELECT * FROM user_updates u WHERE EXISTS (
        FROM log WHERE table_name = 'users' AND row_id = u.user_id AND row_time = u.update_ts AND in_time)
    QUALIFY row_number() OVER (PARTITION BY user_id, reg_date ORDER BY update_ts DESC, birth_date DESC NULLS LAST,
                                            gender DESC NULLS LAST) = 1
), users AS (
    SELECT 'users' AS table_name, coalesce(s.user_id, t.user_id) AS id, coalesce(s.reg_date, t.reg_date) AS reg_date,
           CAST(NULL AS TIMESTAMP) AS creation_time,
           CASE WHEN t.user_id IS NULL THEN 'missing' WHEN s.user_id IS NULL THEN 'deleted' ELSE 'changed' END AS difference
    FROM source_users s FULL JOIN target_users t
      ON s.user_id = t.user_id AND s.reg_date IS NOT DISTINCT FROM t.reg_date
    WHERE s.user_id IS NULL OR t.user_id IS NULL OR s.birth_date IS DISTINCT FROM t.birth_date
       OR s.gender IS DISTINCT FROM t.gender OR s.update_ts IS DISTINCT FROM t.update_ts
), orders AS (
    SELECT 'orders' AS table_name, l.order_id AS id, CAST(NULL AS DATE) AS reg_date, l.creation_time,
           CASE WHEN coalesce(bool_or(in_time), false) THEN 'changed' ELSE 'missing' END AS difference
    FROM (SELECT DISTINCT order_id, creation_time FROM order_lines WHERE creation_time IS NOT NULL) l
    LEFT JOIN log ON table_name = 'order_items' AND row_id = l.order_id AND row_time = l.creation_time
    GROUP BY l.order_id, l.creation_time
    HAVING NOT coalesce(bool_and(in_time), false)
)
SELECT * FROM users UNION ALL SELECT * FROM orders
