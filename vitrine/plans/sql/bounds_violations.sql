-- Rows that do not fit declared sizes and ranges, per table and rule.
WITH v AS (
    SELECT 'product_catalog' AS table_name, 'long_name' AS rule, count(*) FILTER (WHERE length(name) > 50) AS rows
    FROM product_catalog
    UNION ALL SELECT 'product_catalog', 'negative_price', count(*) FILTER (WHERE price < 0) FROM product_catalog
    UNION ALL SELECT 'price_updates', 'long_name', count(*) FILTER (WHERE length(name) > 50) FROM price_updates
    UNION ALL SELECT 'price_updates', 'negative_price', count(*) FILTER (WHERE price < 0) FROM price_updates
    UNION ALL SELECT 'order_lines', 'quantity_range',
                     count(*) FILTER (WHERE product_quant < 1 OR product_quant > 32767) FROM order_lines
)
SELECT * FROM v WHERE rows > 0
