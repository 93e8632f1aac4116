-- At every ten-second tick, the sessions live then (latest request within 1800 s) that met server errors.
WITH f AS (
  SELECT line_id, received_at AS ts, regexp_full_match(value, {LOG_PATTERN}) AS v, regexp_extract(value, {LOG_PATTERN}, 1) AS ip0,
         regexp_extract(value, {LOG_PATTERN}, 5) AS req, TRY_CAST(regexp_extract(value, {LOG_PATTERN}, 6) AS INTEGER) AS status
  FROM log_lines
), c AS (
  SELECT CASE WHEN v THEN ip0 ELSE 'error' END AS ip, epoch_us(ts) AS us, line_id,
         CASE WHEN v THEN coalesce(string_split(rtrim(req, ' '), ' ')[2], '[error]') ELSE 'error' END AS url,
         CASE WHEN v AND status BETWEEN 500 AND 599 THEN 1 ELSE 0 END AS e
  FROM f
), g AS (
  SELECT *, us - lag(us) OVER w AS idle, row_number() OVER w AS rn FROM c WINDOW w AS (PARTITION BY ip ORDER BY us, line_id)
), s AS (
  SELECT *, count_if(idle IS NULL OR idle > 1800000000) OVER (PARTITION BY ip ORDER BY rn) AS sid FROM g
), r AS (
  SELECT ip, us, count(*) OVER w AS n, sum(e) OVER w AS errors, first_value(url) OVER w AS first_url,
         lead(us) OVER (PARTITION BY ip ORDER BY rn) AS next_us
  FROM s WINDOW w AS (PARTITION BY ip, sid ORDER BY rn)
), held AS (
  SELECT *, us // 10000000 + 1 AS lo,
         least(coalesce(next_us // 10000000, (SELECT max(us) // 10000000 + 1 FROM c)), (us + 1800000000) // 10000000, (SELECT max(us) // 10000000 + 1 FROM c)) AS hi
  FROM r WHERE errors > 0
)
SELECT to_timestamp((unnest(range(lo, hi + 1)) * 10)::DOUBLE) AS batch_end, ip, n AS session_length, errors::BIGINT AS errors, first_url FROM held WHERE lo <= hi
