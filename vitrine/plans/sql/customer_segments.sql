-- Buyers scored in fifths by their last order, number of orders and value.
WITH history AS (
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
), priced AS (
    SELECT l.order_id, l.product_id, l.product_quant, l.creation_time, h.price AS unit_price,
           h.price * l.product_quant AS line_amount
    FROM order_lines l
    LEFT JOIN history h
      ON h.product_id = l.product_id AND h.record_start <= l.creation_time AND l.creation_time < h.record_end
    WHERE l.creation_time IS NOT NULL
), amounts AS (
    SELECT order_id, sum(line_amount) AS amount FROM priced GROUP BY order_id
), purchases AS (
    SELECT user_id, order_id, max(action_time) AS last_order FROM order_actions
    WHERE action = 'create_order' AND user_id IS NOT NULL AND order_id IS NOT NULL
      AND order_id NOT IN (SELECT order_id FROM order_actions WHERE action = 'cancel_order' AND order_id IS NOT NULL)
    GROUP BY ALL
), buyers AS (
    SELECT user_id, max(last_order) AS last_order, count(*) AS orders,
           CAST(coalesce(sum(amount), 0) AS BIGINT) AS amount
    FROM purchases LEFT JOIN amounts USING (order_id) GROUP BY user_id
)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_order) - 1) // count(*) OVER () AS INT) AS recency,
       CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INT) AS frequency,
       CAST(1 + 5 * (rank() OVER (ORDER BY amount) - 1) // count(*) OVER () AS INT) AS monetary
FROM buyers
