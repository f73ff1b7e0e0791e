-- Version in effect at the end of each day, per product, up to the last day a version starts.
WITH history AS (
    SELECT product_id, name, price, update_ts AS record_start,
           coalesce(lead(update_ts) OVER (PARTITION BY product_id ORDER BY update_ts),
                    TIMESTAMP '2100-01-01 00:00:00') AS record_end,
           insertion_ts
    FROM (
        SELECT *, CAST(CAST(update_ts AS DATE) + 1 AS TIMESTAMP) AS insertion_ts,
               row_number() OVER (PARTITION BY product_id, update_ts
                                  ORDER BY price DESC NULLS LAST, name DESC NULLS LAST) AS rn
        FROM price_updates WHERE update_ts IS NOT NULL
    ) WHERE rn = 1
), bounds AS (
    SELECT max(CAST(update_ts AS DATE)) AS last_day FROM price_updates WHERE update_ts IS NOT NULL
), spans AS (
    SELECT h.*, CAST(record_start AS DATE) AS a,
           CASE WHEN record_end = TIMESTAMP '2100-01-01 00:00:00' THEN b.last_day
                ELSE CAST(record_end AS DATE) - 1 END AS z
    FROM history h, bounds b
)
SELECT CAST(d AS DATE) AS day, product_id, name, price, record_start
FROM (SELECT *, unnest(generate_series(CAST(a AS TIMESTAMP), CAST(z AS TIMESTAMP), INTERVAL 1 DAY)) AS d
      FROM spans WHERE z >= a)
