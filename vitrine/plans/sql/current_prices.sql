-- Open version of every product.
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
)
SELECT product_id, name, price, record_start FROM history WHERE record_end = TIMESTAMP '2100-01-01 00:00:00'
