-- Steps from url to url within sessions (gap over 1800 s splits), null before the first and after the last.
WITH valid AS (
  SELECT regexp_extract(value, {LOG_PATTERN}, 1) AS ip, received_at AS ts, line_id,
         coalesce(string_split(rtrim(regexp_extract(value, {LOG_PATTERN}, 5), ' '), ' ')[2], '[error]') AS url
  FROM log_lines WHERE regexp_full_match(value, {LOG_PATTERN})
), ordered AS (
  SELECT url, epoch_us(ts) AS us, row_number() OVER w AS r, lead(url) OVER w AS next_url, epoch_us(lead(ts) OVER w) AS next_us, epoch_us(lag(ts) OVER w) AS prev_us
  FROM valid WINDOW w AS (PARTITION BY ip ORDER BY ts, line_id)
), steps AS (
  SELECT url AS from_url, CASE WHEN next_us - us <= 1800000000 THEN next_url END AS to_url FROM ordered
  UNION ALL SELECT NULL, url FROM ordered WHERE prev_us IS NULL OR us - prev_us > 1800000000
)
SELECT from_url, to_url, count(*) AS n FROM steps GROUP BY ALL
