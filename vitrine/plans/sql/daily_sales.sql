-- Lines, units and revenue per day and product.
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
)
SELECT CAST(creation_time AS DATE) AS sale_date, product_id, count(*) AS lines,
       CAST(coalesce(sum(product_quant), 0) AS BIGINT) AS units, CAST(sum(line_amount) AS BIGINT) AS revenue
FROM priced GROUP BY 1, 2
