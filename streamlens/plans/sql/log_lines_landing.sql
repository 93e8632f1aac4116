-- Every row unchanged, with its UTC arrival date.
SELECT line_id, host, site, received_at, value, CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS received_date
FROM log_lines
