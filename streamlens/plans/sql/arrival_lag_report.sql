-- Per host and UTC hour of the logged time: lines, lines over 60 s late, worst lag in seconds.
WITH p AS (
  SELECT host, received_at,
         try_strptime(regexp_extract(value, {LOG_PATTERN}, 4), '%d/%b/%Y:%H:%M:%S %z') AS log_time
  FROM log_lines WHERE regexp_full_match(value, {LOG_PATTERN})
)
SELECT host, to_timestamp((floor(epoch_us(log_time) / 3600000000) * 3600)::DOUBLE) AS hour_start, count(*)::BIGINT AS lines,
       count_if(epoch_us(received_at) - epoch_us(log_time) > 60000000)::BIGINT AS late_lines,
       max(epoch_us(received_at) - epoch_us(log_time)) / 1000000.0 AS max_lag_seconds
FROM p WHERE log_time IS NOT NULL GROUP BY ALL
