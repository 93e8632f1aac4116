-- Rows of each status class per window [T-300s, T); no zero rows.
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
  SELECT s, CASE WHEN is_valid AND status BETWEEN 200 AND 299 THEN 'Success' WHEN is_valid AND status BETWEEN 500 AND 599 THEN 'Failure' ELSE 'Other' END AS status_class, count(*) AS c FROM fields GROUP BY ALL
)
SELECT to_timestamp((s + d)::DOUBLE) AS window_end, status_class, sum(c)::BIGINT AS n
FROM panes, range(1, 301) AS r(d) GROUP BY ALL
