-- Orders with a creation time and no order line.
SELECT order_id, creation_time FROM order_headers h
WHERE creation_time IS NOT NULL AND NOT EXISTS (SELECT 1 FROM order_lines l WHERE l.order_id = h.order_id)
