-- Sales booked at the run that found them, and taken back at the run that found the cancellation.
WITH history AS (
    SELECT product_id, price, update_ts AS record_start,
           coalesce(lead(update_ts) OVER (PARTITION BY product_id ORDER BY update_ts), TIMESTAMP '2100-01-01') AS record_end
    FROM (FROM price_updates WHERE update_ts IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY product_id, update_ts ORDER BY price DESC NULLS LAST, name DESC NULLS LAST) = 1)
), seen AS (
    SELECT table_name, row_id, row_time, max(CASE WHEN captured_at = date_trunc('day', captured_at) THEN captured_at
                                                  ELSE date_trunc('day', captured_at) + INTERVAL 1 DAY END) AS run
    FROM capture_log WHERE row_time IS NOT NULL GROUP BY ALL
), cancelled AS (
    SELECT order_id, min(greatest(date_trunc('day', action_time) + INTERVAL 1 DAY, run)) AS run
    FROM order_actions LEFT JOIN seen ON table_name = 'user_actions' AND row_id = order_id AND row_time = action_time
    WHERE action = 'cancel_order' AND order_id IS NOT NULL GROUP BY order_id
), lines AS (
    SELECT l.*, h.price * l.product_quant AS amount, c.run AS cancel_run,
           greatest(date_trunc('day', l.creation_time) + INTERVAL 1 DAY, s.run) AS run
    FROM order_lines l
    LEFT JOIN history h ON h.product_id = l.product_id AND h.record_start <= l.creation_time AND l.creation_time < h.record_end
    LEFT JOIN seen s ON s.table_name = 'order_items' AND s.row_id = l.order_id AND s.row_time = l.creation_time
    LEFT JOIN cancelled c ON c.order_id = l.order_id
    WHERE l.creation_time IS NOT NULL
), entries AS (
    SELECT run, creation_time, product_id, product_quant, amount, 1 AS sign FROM lines
    UNION ALL
    SELECT greatest(run, cancel_run), creation_time, product_id, product_quant, amount, -1 FROM lines WHERE cancel_run IS NOT NULL
)
SELECT CAST(run AS TIMESTAMP) AS run_ts, CAST(creation_time AS DATE) AS sale_date, product_id, CAST(sum(sign) AS BIGINT) AS lines,
       CAST(sum(sign * coalesce(product_quant, 0)) AS BIGINT) AS units, CAST(sum(sign * coalesce(amount, 0)) AS BIGINT) AS revenue
FROM entries GROUP BY ALL
