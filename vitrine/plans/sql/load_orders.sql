-- The array-valued order target rebuilt from order lines.
WITH orders_target AS (
    SELECT order_id, creation_time,
           list(product_id ORDER BY product_id NULLS FIRST, product_quant NULLS FIRST) AS product_ids,
           list(product_quant ORDER BY product_id NULLS FIRST, product_quant NULLS FIRST) AS product_quant,
           CAST(CAST(creation_time AS DATE) + 1 AS TIMESTAMP) AS insertion_ts
    FROM order_lines WHERE creation_time IS NOT NULL
    GROUP BY order_id, creation_time
)
SELECT * FROM orders_target
