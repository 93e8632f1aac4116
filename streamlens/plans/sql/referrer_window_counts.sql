-- Count of each referrer over [T-300s, T) for every whole second T.
WITH valid AS (
  SELECT floor(epoch_us(received_at) / 1000000)::BIGINT AS s,
         regexp_extract(value, {LOG_PATTERN}, 8) AS referrer
  FROM log_lines
  WHERE regexp_full_match(value, {LOG_PATTERN})
), panes AS (
  SELECT s, referrer, count(*) AS c FROM valid WHERE referrer NOT IN ('', '-') GROUP BY s, referrer
)
SELECT to_timestamp((s + d)::DOUBLE) AS window_end, referrer, sum(c)::BIGINT AS n
FROM panes, range(1, 301) AS r(d)
GROUP BY ALL
