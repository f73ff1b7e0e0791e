-- Rows, repeats and NULLs of each day's load, judged by the median of up to 14 days before.
WITH figures AS (
    SELECT 'users' AS table_name, CAST(update_ts AS DATE) AS day, count(*) AS rows,
           count(*) - count(DISTINCT r) AS repeats, (count(*) - count(user_id)) + (count(*) - count(birth_date)) + (count(*) - count(gender)) + (count(*) - count(reg_date)) + (count(*) - count(update_ts)) AS nulls
    FROM user_updates r WHERE update_ts IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT 'orders' AS table_name, CAST(creation_time AS DATE) AS day, count(*) AS rows,
           count(*) - count(DISTINCT r) AS repeats, (count(*) - count(order_id)) + (count(*) - count(creation_time)) AS nulls
    FROM order_headers r WHERE creation_time IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT 'order_items' AS table_name, CAST(creation_time AS DATE) AS day, count(*) AS rows,
           count(*) - count(DISTINCT r) AS repeats, (count(*) - count(order_id)) + (count(*) - count(product_id)) + (count(*) - count(product_quant)) + (count(*) - count(creation_time)) AS nulls
    FROM order_lines r WHERE creation_time IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT 'user_actions' AS table_name, CAST(action_time AS DATE) AS day, count(*) AS rows,
           count(*) - count(DISTINCT r) AS repeats, (count(*) - count(user_id)) + (count(*) - count(order_id)) + (count(*) - count(action)) + (count(*) - count(action_time)) AS nulls
    FROM order_actions r WHERE action_time IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT 'products' AS table_name, CAST(update_ts AS DATE) AS day, count(*) AS rows,
           count(*) - count(DISTINCT r) AS repeats, (count(*) - count(product_id)) + (count(*) - count(name)) + (count(*) - count(price)) + (count(*) - count(update_ts)) AS nulls
    FROM price_updates r WHERE update_ts IS NOT NULL GROUP BY ALL
), days AS (
    SELECT table_name, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM figures GROUP BY 1
), filled AS (
    SELECT table_name, day, coalesce(rows, 0) AS rows, coalesce(repeats, 0) AS repeats, coalesce(nulls, 0) AS nulls
    FROM days LEFT JOIN figures USING (table_name, day)
), judged AS (
    SELECT *, list(value) OVER before AS earlier, median(value) OVER before AS expected,
           row_number() OVER (PARTITION BY table_name, measure ORDER BY day) AS place
    FROM (UNPIVOT filled ON rows, repeats, nulls INTO NAME measure VALUE value)
    WINDOW before AS (PARTITION BY table_name, measure ORDER BY day ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
), spread AS (
    SELECT *, list_median(list_transform(earlier, lambda v: abs(v - expected))) AS spread FROM judged WHERE place >= 8
)
SELECT table_name, day, measure, CAST(value AS BIGINT) AS value, CAST(expected AS DOUBLE) AS expected, CAST(spread AS DOUBLE) AS spread,
       abs(value - expected) > greatest(5 * spread, 0.5 * expected, 10) AS unusual
FROM spread
