-- Constraint violations of the source tables built from the four archives.
WITH users AS (
WITH raw AS (
    SELECT user_id, NULLIF(birth_date, '') AS birth_date, NULLIF(gender, '') AS gender FROM user_archive
), top AS (
    SELECT max(user_id) AS m FROM raw
), parts AS (
    SELECT r.user_id, r.gender,
           regexp_extract(r.birth_date, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})$', ['d', 'm', 'y']) AS p,
           r.birth_date
    FROM raw r, top
    WHERE r.user_id >= 1 AND r.user_id <= top.m
), kept AS (
    SELECT user_id,
           CASE WHEN birth_date IS NULL THEN NULL ELSE make_date(
               CAST(p.y AS INTEGER) + CASE WHEN CAST(p.y AS INTEGER) >= 69 THEN 1900 ELSE 2000 END,
               CAST(p.m AS INTEGER), CAST(p.d AS INTEGER)) END AS birth_date,
           gender, DATE '2022-08-24' AS reg_date, TIMESTAMP '2022-08-24 00:00:00' AS update_ts
    FROM parts
), ids AS (
    SELECT unnest(generate_series(1, (SELECT m FROM top))) AS user_id
)
SELECT * FROM kept
UNION ALL
SELECT i.user_id, NULL::DATE, NULL::VARCHAR, NULL::DATE, NULL::TIMESTAMP
FROM ids i WHERE NOT EXISTS (SELECT 1 FROM kept k WHERE k.user_id = i.user_id)
), orders AS (
WITH raw AS (
    SELECT order_id, NULLIF(creation_time, '') AS creation_time,
           NULLIF(product_ids, '') AS product_ids, NULLIF(product_quant, '') AS product_quant
    FROM order_archive
), top AS (
    SELECT max(order_id) AS m FROM raw
), parts AS (
    SELECT r.*, regexp_extract(r.creation_time, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$',
                               ['d', 'm', 'y', 'h', 'mi']) AS p
    FROM raw r, top WHERE r.order_id >= 1 AND r.order_id <= top.m
), kept AS (
    SELECT order_id,
           CASE WHEN creation_time IS NULL THEN NULL ELSE make_timestamp(
               CAST(p.y AS INTEGER) + CASE WHEN CAST(p.y AS INTEGER) >= 69 THEN 1900 ELSE 2000 END,
               CAST(p.m AS INTEGER), CAST(p.d AS INTEGER), CAST(p.h AS INTEGER), CAST(p.mi AS INTEGER), 0) END
               AS creation_time,
           CAST(replace(product_ids, '"', '') AS BIGINT[]) AS product_ids,
           CAST(replace(product_quant, '"', '') AS INTEGER[]) AS product_quant
    FROM parts
), ids AS (
    SELECT unnest(generate_series(1, (SELECT m FROM top))) AS order_id
)
SELECT * FROM kept
UNION ALL
SELECT i.order_id, NULL::TIMESTAMP, NULL::BIGINT[], NULL::INTEGER[]
FROM ids i WHERE NOT EXISTS (SELECT 1 FROM kept k WHERE k.order_id = i.order_id)
), actions AS (
WITH parts AS (
    SELECT user_id, order_id, NULLIF(action, '') AS action,
           regexp_extract(action_time, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$',
                          ['d', 'm', 'y', 'h', 'mi']) AS p
    FROM action_archive
)
SELECT user_id, order_id, action,
       make_timestamp(CAST(p.y AS INTEGER) + CASE WHEN CAST(p.y AS INTEGER) >= 69 THEN 1900 ELSE 2000 END,
                      CAST(p.m AS INTEGER), CAST(p.d AS INTEGER), CAST(p.h AS INTEGER), CAST(p.mi AS INTEGER), 0)
           AS action_time
FROM parts
),
products AS (
    SELECT product_id, NULLIF(name, '') AS name, price FROM product_catalog
), n AS (
    SELECT *, greatest(len(coalesce(product_ids, [])), len(coalesce(product_quant, []))) AS n FROM orders
), items AS (
    SELECT order_id, product_ids[pos] AS product_id FROM (SELECT *, unnest(generate_series(1, n)) AS pos FROM n WHERE n > 0)
), report AS (
    SELECT 'users' AS table_name, 'duplicate_key' AS rule, CAST(user_id AS VARCHAR) AS value
    FROM users GROUP BY user_id HAVING count(*) > 1
    UNION ALL
    SELECT 'orders', 'duplicate_key', CAST(order_id AS VARCHAR) FROM orders GROUP BY order_id HAVING count(*) > 1
    UNION ALL
    SELECT 'products', 'duplicate_key', CAST(product_id AS VARCHAR) FROM products GROUP BY product_id HAVING count(*) > 1
    UNION ALL
    SELECT 'user_actions', 'unknown_user', CAST(user_id AS VARCHAR) FROM actions a
    WHERE user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = a.user_id)
    UNION ALL
    SELECT 'user_actions', 'unknown_order', CAST(order_id AS VARCHAR) FROM actions a
    WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM orders o WHERE o.order_id = a.order_id)
    UNION ALL
    SELECT 'order_items', 'unknown_product', CAST(product_id AS VARCHAR) FROM items i
    WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.product_id)
    UNION ALL
    SELECT 'users', 'bad_gender', gender FROM users WHERE gender IS NOT NULL AND gender NOT IN ('male', 'female')
    UNION ALL
    SELECT 'user_actions', 'bad_action', action FROM actions
    WHERE action IS NOT NULL AND action NOT IN ('create_order', 'cancel_order')
    UNION ALL
    SELECT 'products', 'long_name', CAST(product_id AS VARCHAR) FROM products WHERE length(name) > 50
    UNION ALL
    SELECT 'products', 'negative_price', CAST(product_id AS VARCHAR) FROM products WHERE price < 0
)
SELECT DISTINCT table_name, rule, value FROM report
