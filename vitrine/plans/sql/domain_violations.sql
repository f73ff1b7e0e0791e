-- Gender, action and seller status values outside their domains.
SELECT 'gender' AS column_name, gender AS value, count(*) AS rows FROM user_updates
WHERE gender IS NOT NULL AND gender NOT IN ('male', 'female') GROUP BY gender
UNION ALL
SELECT 'action', action, count(*) FROM order_actions
WHERE action IS NOT NULL AND action NOT IN ('create_order', 'cancel_order') GROUP BY action
UNION ALL
SELECT 'status', status, count(*) FROM (
    SELECT unnest(from_json(body, '[{"seller_id":"BIGINT","status":"VARCHAR","risk_score":"DOUBLE"}]'),
                  recursive := true)
    FROM seller_responses
) WHERE status IS NOT NULL AND status NOT IN ('basic', 'premium') GROUP BY status
