-- Incidents of each site (breaches at most 1800 s apart) and the traffic of their windows.
WITH fields AS (
  SELECT coalesce(site, chr(0)) AS site, floor(epoch_us(received_at) / 1000000)::BIGINT AS s, regexp_full_match(value, {LOG_PATTERN}) AS v,
         regexp_extract(value, {LOG_PATTERN}, 1) AS ip, TRY_CAST(regexp_extract(value, {LOG_PATTERN}, 6) AS INTEGER) AS status,
         coalesce(string_split(rtrim(regexp_extract(value, {LOG_PATTERN}, 5), ' '), ' ')[2], '[error]') AS url
  FROM log_lines
), panes AS (
  SELECT site, s, count_if(v AND status BETWEEN 200 AND 299) AS ps, count_if(v AND status BETWEEN 500 AND 599) AS pf FROM fields GROUP BY ALL
), ticks AS (
  SELECT site, unnest(range(min(s) + 1, max(s) + 2)) AS k FROM panes GROUP BY site
), totals AS (
  SELECT t.site, k, sum(coalesce(ps, 0)) OVER w AS success, sum(coalesce(pf, 0)) OVER w AS failure
  FROM ticks t LEFT JOIN panes p ON p.site = t.site AND p.s + 1 = t.k
  WINDOW w AS (PARTITION BY t.site ORDER BY k RANGE BETWEEN 299 PRECEDING AND CURRENT ROW)
), breaches AS (
  SELECT site, k, lag(k) OVER (PARTITION BY site ORDER BY k) AS before FROM totals WHERE success + failure > 100 AND failure > 0.5 * success
), numbered AS (
  SELECT site, k, count_if(before IS NULL OR k - before > 1800) OVER (PARTITION BY site ORDER BY k) AS i FROM breaches
), incidents AS (
  SELECT site, min(k) AS lo, max(k) AS hi FROM numbered GROUP BY site, i
), hits AS (
  SELECT i.site, lo, hi, ip, url, status BETWEEN 500 AND 599 AS failed FROM incidents i JOIN fields f ON f.site = i.site AND v AND s >= lo - 300 AND s < hi
), worst AS (
  SELECT site, lo, url FROM hits GROUP BY site, lo, url QUALIFY row_number() OVER (PARTITION BY site, lo ORDER BY count_if(failed) DESC, url) = 1
)
SELECT nullif(h.site, chr(0)) AS site, to_timestamp(lo::DOUBLE) AS first_breach, to_timestamp(hi::DOUBLE) AS last_breach,
       count(*) AS requests, count_if(failed) AS failures, count(DISTINCT ip) FILTER (WHERE failed) AS clients_hit, any_value(w.url) AS top_url
FROM hits h JOIN worst w USING (site, lo) GROUP BY h.site, lo, hi
