-- Cleaned user archive: parsed birth dates, default stamps, placeholders for missing ids.
WITH raw AS (
    SELECT user_id, NULLIF(birth_date, '') AS birth_date, NULLIF(gender, '') AS gender FROM user_archive
), top AS (
    SELECT max(user_id) AS m FROM raw
), parts AS (
    SELECT r.user_id, r.gender,
           regexp_extract(r.birth_date, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})$', ['d', 'm', 'y']) AS p,
           r.birth_date
    FROM raw r, top
    WHERE r.user_id >= 1 AND r.user_id <= top.m
), kept AS (
    SELECT user_id,
           CASE WHEN birth_date IS NULL THEN NULL ELSE make_date(
               CAST(p.y AS INTEGER) + CASE WHEN CAST(p.y AS INTEGER) >= 69 THEN 1900 ELSE 2000 END,
               CAST(p.m AS INTEGER), CAST(p.d AS INTEGER)) END AS birth_date,
           gender, DATE '2022-08-24' AS reg_date, TIMESTAMP '2022-08-24 00:00:00' AS update_ts
    FROM parts
), ids AS (
    SELECT unnest(generate_series(1, (SELECT m FROM top))) AS user_id
)
SELECT * FROM kept
UNION ALL
SELECT i.user_id, NULL::DATE, NULL::VARCHAR, NULL::DATE, NULL::TIMESTAMP
FROM ids i WHERE NOT EXISTS (SELECT 1 FROM kept k WHERE k.user_id = i.user_id)
