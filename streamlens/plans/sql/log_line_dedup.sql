-- Each line_id once, at its earliest arrival.
SELECT line_id, host, site, received_at, value FROM (
  SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY received_at) AS rn FROM log_lines
) WHERE rn = 1
