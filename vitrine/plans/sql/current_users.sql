-- Latest known state of every user.
WITH current_users AS (
    SELECT user_id, birth_date, gender, reg_date, update_ts FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id
                                     ORDER BY update_ts DESC NULLS LAST, reg_date DESC NULLS LAST,
                                              birth_date DESC NULLS LAST, gender DESC NULLS LAST) AS rn
        FROM user_updates WHERE update_ts IS NOT NULL
    ) WHERE rn = 1
)
SELECT * FROM current_users
