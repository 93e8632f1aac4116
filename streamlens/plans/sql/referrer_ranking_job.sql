-- Ten most frequent referrers over [T-300s, T) for every whole second T; ties by referrer.
WITH valid AS (
  SELECT floor(epoch_us(received_at) / 1000000)::BIGINT AS s,
         regexp_extract(value, {LOG_PATTERN}, 8) AS referrer
  FROM log_lines
  WHERE regexp_full_match(value, {LOG_PATTERN})
), panes AS (
  SELECT s, referrer, count(*) AS c FROM valid WHERE referrer NOT IN ('', '-') GROUP BY s, referrer
), counts AS (
  SELECT s + d AS k, referrer, sum(c)::BIGINT AS n FROM panes, range(1, 301) AS r(d) GROUP BY ALL
), ranked AS (
  SELECT k, referrer, n, row_number() OVER (PARTITION BY k ORDER BY n DESC, referrer) AS rank FROM counts
)
SELECT to_timestamp(k::DOUBLE) AS window_end, rank::INTEGER AS rank, referrer, n FROM ranked WHERE rank <= 10
