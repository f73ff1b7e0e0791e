-- Users kept as several target rows because their reg_date changed.
WITH users_target AS (
    SELECT user_id, CAST(birth_date AS TIMESTAMP) AS birth_date, gender, reg_date, update_ts, insertion_ts
    FROM (
        SELECT *, CAST(CAST(update_ts AS DATE) + 1 AS TIMESTAMP) AS insertion_ts,
               row_number() OVER (PARTITION BY user_id, reg_date
                                  ORDER BY update_ts DESC NULLS LAST, birth_date DESC NULLS LAST,
                                           gender DESC NULLS LAST) AS rn
        FROM user_updates WHERE update_ts IS NOT NULL
    ) WHERE rn = 1
)
SELECT user_id, list_sort(list(DISTINCT reg_date) FILTER (WHERE reg_date IS NOT NULL)) AS reg_dates,
       max(update_ts) AS latest_update
FROM users_target GROUP BY user_id HAVING count(*) >= 2
