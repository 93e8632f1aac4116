-- Ten most frequent referring hosts over [T-300s, T) for every whole second T; ties by host.
WITH valid AS (
  SELECT floor(epoch_us(received_at) / 1000000)::BIGINT AS s, regexp_extract(value, {LOG_PATTERN}, 8) AS referrer
  FROM log_lines WHERE regexp_full_match(value, {LOG_PATTERN})
), hosts AS (
  SELECT s, regexp_replace(regexp_replace(regexp_extract(referrer, '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)', 1), '^.*@', '', 's'), ':[0-9]*$', '') AS host
  FROM valid WHERE referrer NOT IN ('', '-')
), panes AS (
  SELECT s, CASE WHEN host = '' THEN '[error]' ELSE translate(host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') END AS domain, count(*) AS c FROM hosts GROUP BY ALL
), counts AS (
  SELECT s + d AS k, domain, sum(c)::BIGINT AS n FROM panes, range(1, 301) AS r(d) GROUP BY ALL
)
SELECT to_timestamp(k::DOUBLE) AS window_end, row_number() OVER (PARTITION BY k ORDER BY n DESC, domain)::INTEGER AS rank, domain, n
FROM counts QUALIFY rank <= 10
