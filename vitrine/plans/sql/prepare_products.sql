-- The product catalog with its default update stamp.
SELECT product_id, NULLIF(name, '') AS name, price, TIMESTAMP '2022-08-24 00:00:00' AS update_ts
FROM product_catalog
