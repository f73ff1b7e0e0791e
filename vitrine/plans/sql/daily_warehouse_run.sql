-- Target rows after one run at 2022-09-15 into empty targets.
WITH w AS (SELECT TIMESTAMP '2022-09-14 00:00:00' AS lo, TIMESTAMP '2022-09-15 00:00:00' AS hi),
staged AS (
    SELECT feed,
           list_transform(from_json(body, '[{"seller_id":"BIGINT","status":"VARCHAR","risk_score":"DECIMAL(38,18)"}]'),
                          lambda x: {'seller_id': x.seller_id, 'status': x.status,
                                'risk_score': CAST(round(x.risk_score, 4) AS DECIMAL(9,4))}) AS seller_info,
           run_ts AS insertion_ts
    FROM (
        SELECT *, row_number() OVER (PARTITION BY feed, run_ts ORDER BY fetched_at DESC, body DESC) AS rn
        FROM seller_responses WHERE run_ts = TIMESTAMP '2022-09-15 00:00:00'
    ) WHERE rn = 1
)
SELECT 'users' AS table_name, count(*) AS rows FROM (
    SELECT DISTINCT user_id, reg_date FROM user_updates, w WHERE update_ts >= lo AND update_ts < hi)
UNION ALL
SELECT 'user_actions', count(*) FROM (
    SELECT DISTINCT order_id, action_time FROM order_actions, w WHERE action_time >= lo AND action_time < hi)
UNION ALL
SELECT 'orders', count(*) FROM (
    SELECT DISTINCT order_id, creation_time FROM order_lines, w WHERE creation_time >= lo AND creation_time < hi)
UNION ALL
SELECT 'products', count(*) FROM (
    SELECT DISTINCT product_id, update_ts FROM price_updates, w WHERE update_ts >= lo AND update_ts < hi)
UNION ALL
SELECT 'sellers', count(*) FROM (SELECT DISTINCT unnest(seller_info).seller_id FROM staged)
