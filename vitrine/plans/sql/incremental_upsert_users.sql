-- The user target after the batches up to 2022-09-15.
WITH users_target AS (
    SELECT user_id, CAST(birth_date AS TIMESTAMP) AS birth_date, gender, reg_date, update_ts, insertion_ts
    FROM (
        SELECT *, CAST(CAST(update_ts AS DATE) + 1 AS TIMESTAMP) AS insertion_ts,
               row_number() OVER (PARTITION BY user_id, reg_date
                                  ORDER BY update_ts DESC NULLS LAST, birth_date DESC NULLS LAST,
                                           gender DESC NULLS LAST) AS rn
        FROM user_updates WHERE update_ts IS NOT NULL AND update_ts < TIMESTAMP '2022-09-15 00:00:00'
    ) WHERE rn = 1
)
SELECT * FROM users_target
