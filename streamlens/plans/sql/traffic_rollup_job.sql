-- Each line once, by its earliest arrival, in the UTC hour in which it was logged.
WITH firsts AS (
  SELECT * FROM log_lines QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY received_at) = 1
), parsed AS (
  SELECT site, received_at, regexp_extract(value, {LOG_PATTERN}, 1) AS ip, regexp_extract(value, {LOG_PATTERN}, 6)::INTEGER AS status,
         regexp_extract(value, {LOG_PATTERN}, 7) AS size, try_strptime(regexp_extract(value, {LOG_PATTERN}, 4), '%d/%b/%Y:%H:%M:%S %z') AS logged
  FROM firsts WHERE regexp_full_match(value, {LOG_PATTERN})
)
SELECT site, date_trunc('hour', logged) AS hour_start, count(*) AS requests, count_if(status BETWEEN 500 AND 599) AS failures,
       coalesce(sum(TRY_CAST(size AS BIGINT)) FILTER (WHERE regexp_full_match(size, '[0-9]+')), 0)::BIGINT AS bytes_sent,
       count(DISTINCT ip) AS clients, max(received_at) AS last_received_at
FROM parsed WHERE logged IS NOT NULL GROUP BY site, date_trunc('hour', logged)
