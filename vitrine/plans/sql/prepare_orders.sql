-- Cleaned order archive: parsed times and lists, placeholders for missing ids.
WITH raw AS (
    SELECT order_id, NULLIF(creation_time, '') AS creation_time,
           NULLIF(product_ids, '') AS product_ids, NULLIF(product_quant, '') AS product_quant
    FROM order_archive
), top AS (
    SELECT max(order_id) AS m FROM raw
), parts AS (
    SELECT r.*, regexp_extract(r.creation_time, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$',
                               ['d', 'm', 'y', 'h', 'mi']) AS p
    FROM raw r, top WHERE r.order_id >= 1 AND r.order_id <= top.m
), kept AS (
    SELECT order_id,
           CASE WHEN creation_time IS NULL THEN NULL ELSE make_timestamp(
               CAST(p.y AS INTEGER) + CASE WHEN CAST(p.y AS INTEGER) >= 69 THEN 1900 ELSE 2000 END,
               CAST(p.m AS INTEGER), CAST(p.d AS INTEGER), CAST(p.h AS INTEGER), CAST(p.mi AS INTEGER), 0) END
               AS creation_time,
           CAST(replace(product_ids, '"', '') AS BIGINT[]) AS product_ids,
           CAST(replace(product_quant, '"', '') AS INTEGER[]) AS product_quant
    FROM parts
), ids AS (
    SELECT unnest(generate_series(1, (SELECT m FROM top))) AS order_id
)
SELECT * FROM kept
UNION ALL
SELECT i.order_id, NULL::TIMESTAMP, NULL::BIGINT[], NULL::INTEGER[]
FROM ids i WHERE NOT EXISTS (SELECT 1 FROM kept k WHERE k.order_id = i.order_id)
