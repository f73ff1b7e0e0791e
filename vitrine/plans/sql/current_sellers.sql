-- Every seller's latest snapshot.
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
), elements AS (
    SELECT feed, insertion_ts, unnest(seller_info) AS s, unnest(generate_series(1, len(seller_info))) AS pos
    FROM staged
), sellers_target AS (
    SELECT s.seller_id AS seller_id, s.status AS seller_status, s.risk_score AS risk_score, insertion_ts
    FROM (
        SELECT *, row_number() OVER (PARTITION BY s.seller_id, insertion_ts ORDER BY pos DESC, feed DESC) AS rn
        FROM elements
    ) WHERE rn = 1
)
SELECT seller_id, seller_status, risk_score, insertion_ts FROM (
    SELECT *, row_number() OVER (PARTITION BY seller_id ORDER BY insertion_ts DESC) AS rk FROM sellers_target
) WHERE rk = 1
