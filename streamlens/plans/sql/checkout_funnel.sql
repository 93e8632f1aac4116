-- Shop sessions by the hour in which they began, and how many viewed a product, then the cart, then the checkout.
WITH firsts AS (
  SELECT * FROM log_lines QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY received_at) = 1
), requests AS (
  SELECT line_id, regexp_extract(value, {LOG_PATTERN}, 1) AS ip,
         epoch_us(try_strptime(regexp_extract(value, {LOG_PATTERN}, 4), '%d/%b/%Y:%H:%M:%S %z')) AS us,
         coalesce(string_split(rtrim(regexp_extract(value, {LOG_PATTERN}, 5), ' '), ' ')[2], '[error]') AS url
  FROM firsts WHERE site = 'shop' AND regexp_full_match(value, {LOG_PATTERN})
), marked AS (
  SELECT *, CASE WHEN us - lag(us) OVER w <= 1800000000 THEN 0 ELSE 1 END AS opens, row_number() OVER w AS place
  FROM requests WHERE us IS NOT NULL WINDOW w AS (PARTITION BY ip ORDER BY us, line_id)
), numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY ip ORDER BY place) AS session FROM marked
), viewed AS (
  SELECT *, min(place) FILTER (WHERE starts_with(url, '/product/')) OVER (PARTITION BY ip, session) AS view_place FROM numbered
), carted AS (
  SELECT *, min(place) FILTER (WHERE starts_with(url, '/cart') AND place > view_place) OVER (PARTITION BY ip, session) AS cart_place FROM viewed
), sessions AS (
  SELECT min(us) AS us, min(view_place) AS v, min(cart_place) AS c, min(place) FILTER (WHERE starts_with(url, '/checkout') AND place > cart_place) AS o
  FROM carted GROUP BY ip, session
)
SELECT to_timestamp((floor(us / 3600000000) * 3600)::DOUBLE) AS hour_start, count(*) AS sessions, count(v) AS viewed, count(c) AS carted, count(o) AS checked_out
FROM sessions GROUP BY 1
