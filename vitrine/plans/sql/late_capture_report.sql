SELECT table_name, CAST(row_time AS DATE) AS day, CAST(sum(row_count) AS BIGINT) AS rows,
       CAST(sum(row_count) FILTER (WHERE captured_at > CAST(row_time AS DATE) + INTERVAL 1 DAY) AS BIGINT) AS late_rows,
       max(captured_at) FILTER (WHERE captured_at > CAST(row_time AS DATE) + INTERVAL 1 DAY) AS last_captured
FROM capture_log
WHERE row_time IS NOT NULL
GROUP BY 1, 2
HAVING last_captured IS NOT NULL
