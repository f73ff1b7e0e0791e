-- Cleaned user action archive: parsed action times, every row kept.
WITH parts AS (
    SELECT user_id, order_id, NULLIF(action, '') AS action,
           regexp_extract(action_time, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$',
                          ['d', 'm', 'y', 'h', 'mi']) AS p
    FROM action_archive
)
SELECT user_id, order_id, action,
       make_timestamp(CAST(p.y AS INTEGER) + CASE WHEN CAST(p.y AS INTEGER) >= 69 THEN 1900 ELSE 2000 END,
                      CAST(p.m AS INTEGER), CAST(p.d AS INTEGER), CAST(p.h AS INTEGER), CAST(p.mi AS INTEGER), 0)
           AS action_time
FROM parts
