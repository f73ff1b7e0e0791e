-- Ten products with the most units per day.
SELECT day, CAST(rk AS INTEGER) AS rank, product_id, units FROM (
    SELECT *, row_number() OVER (PARTITION BY day ORDER BY units DESC, product_id ASC) AS rk FROM (
        SELECT CAST(creation_time AS DATE) AS day, product_id,
               CAST(coalesce(sum(product_quant), 0) AS BIGINT) AS units
        FROM order_lines WHERE creation_time IS NOT NULL GROUP BY 1, 2
    )
) WHERE rk <= 10
