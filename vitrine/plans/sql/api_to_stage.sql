-- Latest response of every feed and run, decoded.
WITH staged AS (
    SELECT feed,
           list_transform(from_json(body, '[{"seller_id":"BIGINT","status":"VARCHAR","risk_score":"DECIMAL(38,18)"}]'),
                          lambda x: {'seller_id': x.seller_id, 'status': x.status,
                                'risk_score': CAST(round(x.risk_score, 4) AS DECIMAL(9,4))}) AS seller_info,
           run_ts AS insertion_ts
    FROM (
        SELECT *, row_number() OVER (PARTITION BY feed, run_ts ORDER BY fetched_at DESC, body DESC) AS rn
        FROM seller_responses
    ) WHERE rn = 1
)
SELECT * FROM staged
