-- One row per client session (gap over 1800 s splits), first ten urls, tallies.
WITH f AS (
  SELECT line_id, received_at, regexp_full_match(value, {LOG_PATTERN}) AS v,
         regexp_extract(value, {LOG_PATTERN}, 1) AS ip0,
         regexp_extract(value, {LOG_PATTERN}, 5) AS req,
         CASE WHEN regexp_full_match(value, {LOG_PATTERN}) THEN regexp_extract(value, {LOG_PATTERN}, 6)::INTEGER END AS status
  FROM log_lines
), c AS (
  SELECT CASE WHEN v THEN ip0 ELSE 'error' END AS key, received_at AS ts, line_id AS seq,
         CASE WHEN v THEN coalesce(string_split(rtrim(req, ' '), ' ')[2], '[error]') ELSE 'error' END AS url,
         CASE WHEN v AND status BETWEEN 200 AND 299 THEN 1 ELSE 0 END AS s,
         CASE WHEN v AND status BETWEEN 500 AND 599 THEN 1 ELSE 0 END AS e,
         CASE WHEN v AND NOT (status BETWEEN 200 AND 299) AND NOT (status BETWEEN 500 AND 599) THEN 1 ELSE 0 END AS o
  FROM f
), g0 AS (
  SELECT *, lag(ts) OVER (PARTITION BY key ORDER BY ts, seq) AS prev FROM c
), g AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(ts) - epoch_us(prev) > 1800000000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY key ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS sid FROM g0
), r AS (
  SELECT *, row_number() OVER (PARTITION BY key, sid ORDER BY ts, seq) AS rn FROM g
), sessions AS (
  SELECT key AS ip, min(ts) AS session_start, max(ts) AS session_end, count(*)::BIGINT AS session_length,
         list(url ORDER BY rn) FILTER (WHERE rn <= 10) AS clickstream,
         {'success': sum(s)::BIGINT, 'error': sum(e)::BIGINT, 'other': sum(o)::BIGINT} AS statuses
  FROM r GROUP BY key, sid
)
SELECT ip, session_start, session_end, session_length, clickstream, statuses FROM sessions
