-- Dense totals, health, throttled alarms and stall notices over all lines.
WITH RECURSIVE parsed AS (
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
), panes AS (
  SELECT s AS s,
         count_if(CASE WHEN is_valid AND status BETWEEN 200 AND 299 THEN 'Success' WHEN is_valid AND status BETWEEN 500 AND 599 THEN 'Failure' ELSE 'Other' END = 'Success') AS ps, count_if(CASE WHEN is_valid AND status BETWEEN 200 AND 299 THEN 'Success' WHEN is_valid AND status BETWEEN 500 AND 599 THEN 'Failure' ELSE 'Other' END = 'Failure') AS pf, count(*) AS pr
  FROM fields WHERE TRUE GROUP BY ALL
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
), health AS (
  SELECT *, CASE WHEN success = 0 THEN NULL ELSE failure::DOUBLE / success END AS ratio,
         CASE WHEN success + failure <= 100 THEN 'insufficient'
              WHEN failure > 0.5 * success THEN 'breach' ELSE 'ok' END AS health
  FROM totals
), breaches AS (
  SELECT 'all' AS sk, k FROM health WHERE health = 'breach'
), nxt AS (
  SELECT b1.sk, b1.k, (SELECT min(b2.k) FROM breaches b2 WHERE b2.sk = b1.sk AND b2.k > b1.k + 1800) AS nk
  FROM breaches b1
), alarms(sk, k) AS (
  SELECT sk, min(k) FROM breaches GROUP BY sk
  UNION ALL
  SELECT n.sk, n.nk FROM alarms a JOIN nxt n ON n.sk = a.sk AND n.k = a.k WHERE n.nk IS NOT NULL
), acted AS (
  SELECT h.*, CASE WHEN h.health = 'breach' THEN CASE WHEN a.k IS NOT NULL THEN 'alarm' ELSE 'suppressed' END END AS action
  FROM health h LEFT JOIN alarms a ON a.sk = 'all' AND a.k = h.k
), chg AS (
  SELECT *, CASE WHEN success + failure <> coalesce(lag(success + failure) OVER (ORDER BY k), 0) THEN k END AS ck,
         min(k) OVER () AS first_k
  FROM acted
), stalls AS (
  SELECT *, k - coalesce(max(ck) OVER (ORDER BY k ROWS UNBOUNDED PRECEDING), first_k - 1) AS idle
  FROM chg
)
SELECT to_timestamp(k::DOUBLE) AS window_end, success, failure, pane_rows, ratio, health, action,
       idle::BIGINT AS idle_seconds, idle > 30 AS stalled
FROM stalls
