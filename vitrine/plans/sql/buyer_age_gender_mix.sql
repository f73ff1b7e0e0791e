-- Orders and buyers by gender and age band at order time.
WITH current_users AS (
    SELECT user_id, birth_date, gender, reg_date, update_ts FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id
                                     ORDER BY update_ts DESC NULLS LAST, reg_date DESC NULLS LAST,
                                              birth_date DESC NULLS LAST, gender DESC NULLS LAST) AS rn
        FROM user_updates WHERE update_ts IS NOT NULL
    ) WHERE rn = 1
), f AS (
    SELECT DISTINCT user_id, order_id, CAST(action_time AS DATE) AS d FROM order_actions
    WHERE action = 'create_order' AND user_id IS NOT NULL AND order_id IS NOT NULL
), a AS (
    SELECT f.user_id, f.order_id, u.gender,
           year(f.d) - year(u.birth_date)
           - CASE WHEN month(f.d) < month(u.birth_date)
                       OR (month(f.d) = month(u.birth_date) AND day(f.d) < day(u.birth_date)) THEN 1 ELSE 0 END AS age
    FROM f LEFT JOIN current_users u ON u.user_id = f.user_id
)
SELECT gender,
       CASE WHEN age IS NULL OR age < 0 THEN 'unknown' WHEN age <= 17 THEN 'under_18' WHEN age <= 24 THEN '18_24'
            WHEN age <= 34 THEN '25_34' WHEN age <= 44 THEN '35_44' WHEN age <= 54 THEN '45_54'
            WHEN age <= 64 THEN '55_64' ELSE '65_plus' END AS age_band,
       count(DISTINCT order_id) AS orders, count(DISTINCT user_id) AS buyers
FROM a GROUP BY 1, 2
