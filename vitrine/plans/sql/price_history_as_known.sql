-- The price history after each run, one batch missed and loaded a week later, and how long each row stood.
WITH states AS (
    SELECT *, CASE WHEN batch = TIMESTAMP '2022-09-24' THEN TIMESTAMP '2022-10-01' ELSE batch END AS known
    FROM (SELECT *, CAST(CAST(update_ts AS DATE) + 1 AS TIMESTAMP) AS batch FROM price_updates WHERE update_ts IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY product_id, update_ts ORDER BY price DESC NULLS LAST, name DESC NULLS LAST) = 1
), runs AS (
    SELECT unnest(generate_series(min(batch), greatest(max(batch), TIMESTAMP '2022-10-01'), INTERVAL 1 DAY)) AS run FROM states
), histories AS (
    SELECT run, product_id, name, price, update_ts AS record_start,
           coalesce(lead(update_ts) OVER (PARTITION BY run, product_id ORDER BY update_ts), TIMESTAMP '2100-01-01') AS record_end
    FROM runs JOIN states ON known <= run
)
SELECT product_id, name, price, record_start, record_end, min(run) AS known_from,
       CASE WHEN max(run) = (SELECT max(run) FROM runs) THEN TIMESTAMP '2100-01-01' ELSE max(run) + INTERVAL 1 DAY END AS known_until
FROM histories GROUP BY ALL
