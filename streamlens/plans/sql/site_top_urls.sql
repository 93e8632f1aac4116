-- Ten most requested URLs per site and window [T-300s, T), valid lines.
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
), keyed AS (
  SELECT site, s, coalesce(parts[2], '[error]') AS key FROM fields WHERE is_valid
), panes AS (
  SELECT site, s, key, count(*) AS c FROM keyed GROUP BY ALL
), counts AS (
  SELECT site, s + d AS k, key, sum(c)::BIGINT AS n FROM panes, range(1, 301) AS r(d) GROUP BY ALL
), ranked AS (
  SELECT site, k, key, n, row_number() OVER (PARTITION BY site, k ORDER BY n DESC, key) AS rank FROM counts
)
SELECT site, to_timestamp(k::DOUBLE) AS window_end, rank::INTEGER AS rank, key AS url, n FROM ranked WHERE rank <= 10
