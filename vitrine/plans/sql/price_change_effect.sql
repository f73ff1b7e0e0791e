-- Units sold in the week before and the week after each price change.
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
), prev AS (
    SELECT product_id, record_start, price,
           lag(price) OVER (PARTITION BY product_id ORDER BY record_start) AS old_price,
           row_number() OVER (PARTITION BY product_id ORDER BY record_start) AS k
    FROM history
), changes AS (
    SELECT product_id, record_start AS changed_at, old_price, price AS new_price
    FROM prev WHERE k > 1 AND price IS DISTINCT FROM old_price
)
SELECT c.*,
       CAST(coalesce(sum(product_quant) FILTER (creation_time < changed_at), 0) AS BIGINT) AS units_before,
       CAST(coalesce(sum(product_quant) FILTER (creation_time >= changed_at), 0) AS BIGINT) AS units_after
FROM changes c LEFT JOIN order_lines l
  ON l.product_id = c.product_id AND creation_time >= changed_at - INTERVAL 7 DAY
     AND creation_time < changed_at + INTERVAL 7 DAY
GROUP BY ALL
