-- Dense success/failure totals over [T-300s, T) of the logged time.
WITH parsed AS (
  SELECT line_id, host, site, received_at, value,
         regexp_full_match(value, {LOG_PATTERN}) AS is_valid,
         floor(epoch_us(received_at) / 1000000)::BIGINT AS s
  FROM log_lines
), fields AS (
  SELECT *,
         CASE WHEN is_valid THEN regexp_extract(value, {LOG_PATTERN}, 1) END AS ip,
         CASE WHEN is_valid THEN regexp_extract(value, {LOG_PATTERN}, 5) END AS request,
         CASE WHEN is_valid THEN regexp_extract(value, {LOG_PATTERN}, 6)::INTEGER END AS status,
         CASE WHEN is_valid THEN regexp_extract(value, {LOG_PATTERN}, 9) END AS agent,
         CASE WHEN is_valid THEN string_split(rtrim(regexp_extract(value, {LOG_PATTERN}, 5), ' '), ' ') END AS parts
  FROM parsed
), timed AS (
  SELECT *, try_strptime(regexp_extract(value, {LOG_PATTERN}, 4), '%d/%b/%Y:%H:%M:%S %z') AS log_time FROM fields WHERE is_valid
), fields2 AS (
  SELECT *, floor(epoch_us(log_time) / 1000000)::BIGINT AS ls FROM timed WHERE log_time IS NOT NULL
), panes AS (
  SELECT ls AS s,
         count_if(CASE WHEN is_valid AND status BETWEEN 200 AND 299 THEN 'Success' WHEN is_valid AND status BETWEEN 500 AND 599 THEN 'Failure' ELSE 'Other' END = 'Success') AS ps, count_if(CASE WHEN is_valid AND status BETWEEN 200 AND 299 THEN 'Success' WHEN is_valid AND status BETWEEN 500 AND 599 THEN 'Failure' ELSE 'Other' END = 'Failure') AS pf, count(*) AS pr
  FROM fields2 WHERE TRUE GROUP BY ALL
), bounds AS (
  SELECT min(s) + 1 AS lo, max(s) + 1 AS hi FROM panes GROUP BY ALL
), ticks AS (
  SELECT unnest(range(lo, hi + 1)) AS k FROM bounds
), series AS (
  SELECT t.k, t.k AS kk, coalesce(p.ps, 0) AS ps, coalesce(p.pf, 0) AS pf, coalesce(p.pr, 0) AS pr
  FROM ticks t LEFT JOIN panes p ON p.s + 1 = t.k
), totals AS (
  SELECT k,
         (sum(ps) OVER w)::BIGINT AS success, (sum(pf) OVER w)::BIGINT AS failure, pr::BIGINT AS pane_rows
  FROM series WINDOW w AS (ORDER BY k RANGE BETWEEN 299 PRECEDING AND CURRENT ROW)
)
SELECT to_timestamp(k::DOUBLE) AS window_end, success, failure FROM totals
