-- Per site and UTC hour: valid/invalid lines and status classes of valid lines.
WITH p AS (
  SELECT site, to_timestamp((floor(epoch_us(received_at) / 3600000000) * 3600)::DOUBLE) AS hour_start,
         regexp_full_match(value, {LOG_PATTERN}) AS v,
         CASE WHEN regexp_full_match(value, {LOG_PATTERN}) THEN regexp_extract(value, {LOG_PATTERN}, 6)::INTEGER END AS status
  FROM log_lines
)
SELECT site, hour_start, count_if(v)::BIGINT AS valid_lines, count_if(NOT v)::BIGINT AS invalid_lines,
       count_if(v AND status BETWEEN 200 AND 299)::BIGINT AS success,
       count_if(v AND status BETWEEN 500 AND 599)::BIGINT AS failure,
       count_if(v AND NOT (status BETWEEN 200 AND 299) AND NOT (status BETWEEN 500 AND 599))::BIGINT AS other
FROM p GROUP BY ALL
