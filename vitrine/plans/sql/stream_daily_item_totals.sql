-- Lines and units per day of creation.
SELECT CAST(creation_time AS DATE) AS day, count(*) AS lines, CAST(coalesce(sum(product_quant), 0) AS BIGINT) AS units
FROM order_lines WHERE creation_time IS NOT NULL GROUP BY 1
