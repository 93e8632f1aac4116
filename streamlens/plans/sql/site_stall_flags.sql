-- Per-site seconds since the five-minute success+failure total last changed.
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
), panes AS (
  SELECT site, s AS s,
         count_if(CASE WHEN is_valid AND status BETWEEN 200 AND 299 THEN 'Success' WHEN is_valid AND status BETWEEN 500 AND 599 THEN 'Failure' ELSE 'Other' END = 'Success') AS ps, count_if(CASE WHEN is_valid AND status BETWEEN 200 AND 299 THEN 'Success' WHEN is_valid AND status BETWEEN 500 AND 599 THEN 'Failure' ELSE 'Other' END = 'Failure') AS pf, count(*) AS pr
  FROM fields WHERE TRUE GROUP BY ALL
), bounds AS (
  SELECT site, min(s) + 1 AS lo, max(s) + 1 AS hi FROM panes GROUP BY ALL
), ticks AS (
  SELECT site, unnest(range(lo, hi + 1)) AS k FROM bounds
), series AS (
  SELECT t.site, t.k, t.k AS kk, coalesce(p.ps, 0) AS ps, coalesce(p.pf, 0) AS pf, coalesce(p.pr, 0) AS pr
  FROM ticks t LEFT JOIN panes p ON p.site IS NOT DISTINCT FROM t.site AND p.s + 1 = t.k
), totals AS (
  SELECT site, k,
         (sum(ps) OVER w)::BIGINT AS success, (sum(pf) OVER w)::BIGINT AS failure, pr::BIGINT AS pane_rows
  FROM series WINDOW w AS (PARTITION BY site ORDER BY k RANGE BETWEEN 299 PRECEDING AND CURRENT ROW)
), acted AS (SELECT * FROM totals), chg AS (
  SELECT *, CASE WHEN success + failure <> coalesce(lag(success + failure) OVER (PARTITION BY site ORDER BY k), 0) THEN k END AS ck,
         min(k) OVER (PARTITION BY site ) AS first_k
  FROM acted
), stalls AS (
  SELECT *, k - coalesce(max(ck) OVER (PARTITION BY site ORDER BY k ROWS UNBOUNDED PRECEDING), first_k - 1) AS idle
  FROM chg
)
SELECT site, to_timestamp(k::DOUBLE) AS window_end, (success + failure)::BIGINT AS total,
       idle::BIGINT AS idle_seconds, idle > 30 AS stalled
FROM stalls
