-- Deduplicated target rows after every daily run of the span.
WITH users_target AS (
    SELECT user_id, CAST(birth_date AS TIMESTAMP) AS birth_date, gender, reg_date, update_ts, insertion_ts
    FROM (
        SELECT *, CAST(CAST(update_ts AS DATE) + 1 AS TIMESTAMP) AS insertion_ts,
               row_number() OVER (PARTITION BY user_id, reg_date
                                  ORDER BY update_ts DESC NULLS LAST, birth_date DESC NULLS LAST,
                                           gender DESC NULLS LAST) AS rn
        FROM user_updates WHERE update_ts IS NOT NULL
    ) WHERE rn = 1
), actions_target AS (
    SELECT user_id, order_id, action AS user_action, action_time, CAST(CAST(action_time AS DATE) + 1 AS TIMESTAMP) AS insertion_ts
    FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id, action_time
                                     ORDER BY action DESC NULLS LAST, user_id DESC NULLS LAST) AS rn
        FROM order_actions WHERE action_time IS NOT NULL
    ) WHERE rn = 1
), orders_target AS (
    SELECT order_id, creation_time,
           list(product_id ORDER BY product_id NULLS FIRST, product_quant NULLS FIRST) AS product_ids,
           list(product_quant ORDER BY product_id NULLS FIRST, product_quant NULLS FIRST) AS product_quant,
           CAST(CAST(creation_time AS DATE) + 1 AS TIMESTAMP) AS insertion_ts
    FROM order_lines WHERE creation_time IS NOT NULL
    GROUP BY order_id, creation_time
), history AS (
    SELECT product_id, name, price, update_ts AS record_start,
           coalesce(lead(update_ts) OVER (PARTITION BY product_id ORDER BY update_ts),
                    TIMESTAMP '2100-01-01 00:00:00') AS record_end,
           insertion_ts
    FROM (
        SELECT *, CAST(CAST(update_ts AS DATE) + 1 AS TIMESTAMP) AS insertion_ts,
               row_number() OVER (PARTITION BY product_id, update_ts
                                  ORDER BY price DESC NULLS LAST, name DESC NULLS LAST) AS rn
        FROM price_updates WHERE update_ts IS NOT NULL
    ) WHERE rn = 1
), staged AS (
    SELECT feed,
           list_transform(from_json(body, '[{"seller_id":"BIGINT","status":"VARCHAR","risk_score":"DECIMAL(38,18)"}]'),
                          lambda x: {'seller_id': x.seller_id, 'status': x.status,
                                'risk_score': CAST(round(x.risk_score, 4) AS DECIMAL(9,4))}) AS seller_info,
           run_ts AS insertion_ts
    FROM (
        SELECT *, row_number() OVER (PARTITION BY feed, run_ts ORDER BY fetched_at DESC, body DESC) AS rn
        FROM seller_responses
    ) WHERE rn = 1
), elements AS (
    SELECT feed, insertion_ts, unnest(seller_info) AS s, unnest(generate_series(1, len(seller_info))) AS pos
    FROM staged
), sellers_target AS (
    SELECT s.seller_id AS seller_id, s.status AS seller_status, s.risk_score AS risk_score, insertion_ts
    FROM (
        SELECT *, row_number() OVER (PARTITION BY s.seller_id, insertion_ts ORDER BY pos DESC, feed DESC) AS rn
        FROM elements
    ) WHERE rn = 1
)
SELECT 'users' AS table_name, count(*) AS rows FROM users_target
UNION ALL SELECT 'user_actions', count(*) FROM actions_target
UNION ALL SELECT 'orders', count(*) FROM orders_target
UNION ALL SELECT 'products', count(*) FROM history
UNION ALL SELECT 'sellers', count(*) FROM sellers_target
