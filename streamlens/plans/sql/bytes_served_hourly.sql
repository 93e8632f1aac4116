-- Per site and UTC hour: valid requests and the sum of all-digit response sizes.
WITH p AS (
  SELECT site, to_timestamp((floor(epoch_us(received_at) / 3600000000) * 3600)::DOUBLE) AS hour_start,
         regexp_extract(value, {LOG_PATTERN}, 7) AS b
  FROM log_lines WHERE regexp_full_match(value, {LOG_PATTERN})
)
SELECT site, hour_start, count(*)::BIGINT AS requests,
       coalesce(sum(CASE WHEN regexp_full_match(b, '[0-9]+') THEN b::BIGINT END), 0)::BIGINT AS bytes_sent
FROM p GROUP BY ALL
