-- Order lines re-keyed so catalog products with the same name share the smallest id.
WITH named AS (
    SELECT product_id, lower(regexp_replace(name, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS n FROM product_catalog WHERE name IS NOT NULL
), mapping AS (
    SELECT product_id AS old_id, min(product_id) OVER (PARTITION BY n) AS new_id FROM named
)
SELECT l.order_id, coalesce(m.new_id, l.product_id) AS product_id, l.product_id AS old_product_id,
       l.product_quant, l.creation_time
FROM order_lines l LEFT JOIN mapping m ON m.old_id = l.product_id
