-- Every order line with a time, stamped with its daily batch.
SELECT order_id, product_id, product_quant, creation_time, CAST(CAST(creation_time AS DATE) + 1 AS TIMESTAMP) AS insertion_ts
FROM order_lines WHERE creation_time IS NOT NULL
