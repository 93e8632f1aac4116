-- Clients of each site's hourly cohorts that were active again in each later hour of the logged time.
WITH visits AS (
  SELECT DISTINCT site, regexp_extract(value, {LOG_PATTERN}, 1) AS ip,
         floor(epoch_us(try_strptime(regexp_extract(value, {LOG_PATTERN}, 4), '%d/%b/%Y:%H:%M:%S %z')) / 3600000000)::BIGINT AS hour
  FROM log_lines WHERE regexp_full_match(value, {LOG_PATTERN})
), cohorts AS (
  SELECT *, min(hour) OVER (PARTITION BY site, ip) AS first FROM visits WHERE hour IS NOT NULL
), counts AS (
  SELECT site, first, hour, count(*) AS clients FROM cohorts GROUP BY ALL
)
SELECT site, to_timestamp((first * 3600)::DOUBLE) AS cohort_hour, (hour - first)::INTEGER AS hours_later, clients,
       max(clients) FILTER (WHERE hour = first) OVER (PARTITION BY site, first) AS cohort_clients
FROM counts
