-- Every line keyed by client; 'error' in all three fields when not valid.
WITH f AS (
  SELECT line_id, host, site, received_at, value, regexp_full_match(value, {LOG_PATTERN}) AS v,
         regexp_extract(value, {LOG_PATTERN}, ['ip', 'ident', 'user', 'time', 'request', 'status', 'bytes', 'referrer', 'agent']) AS g
  FROM log_lines
), p AS (
  SELECT line_id, host, site, received_at, value, v,
         CASE WHEN v THEN g.ip END AS ip, CASE WHEN v THEN g.ident END AS ident, CASE WHEN v THEN g.user END AS "user",
         CASE WHEN v THEN try_strptime(g.time, '%d/%b/%Y:%H:%M:%S %z') END AS log_time,
         CASE WHEN v THEN g.request END AS request, CASE WHEN v THEN TRY_CAST(g.status AS INTEGER) END AS status,
         CASE WHEN v AND regexp_full_match(g.bytes, '[0-9]+') THEN TRY_CAST(g.bytes AS BIGINT) END AS bytes,
         CASE WHEN v THEN g.referrer END AS referrer, CASE WHEN v THEN g.agent END AS agent,
         CASE WHEN v THEN string_split(rtrim(g.request, ' '), ' ') END AS parts
  FROM f
)
SELECT line_id, received_at, CASE WHEN v THEN ip ELSE 'error' END AS ip,
       CASE WHEN v THEN coalesce(parts[2], '[error]') ELSE 'error' END AS url,
       CASE WHEN v THEN CASE WHEN v AND status BETWEEN 200 AND 299 THEN 'Success' WHEN v AND status BETWEEN 500 AND 599 THEN 'Failure' ELSE 'Other' END ELSE 'error' END AS status_class
FROM p
