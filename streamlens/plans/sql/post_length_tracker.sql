-- Running post count and longest UTF-16 length after each non-empty one-second bucket.
WITH b AS (
  SELECT floor(epoch_us(received_at) / 1000000)::BIGINT + 1 AS e, count(*) AS n, max((length(text) + length(regexp_replace(text, '[^\x{10000}-\x{10FFFF}]', '', 'g')))) AS m
  FROM feed_posts WHERE text IS NOT NULL GROUP BY ALL
)
SELECT to_timestamp(e::DOUBLE) AS batch_end, (sum(n) OVER w)::BIGINT AS total, (max(m) OVER w)::INTEGER AS max_length
FROM b WINDOW w AS (ORDER BY e ROWS UNBOUNDED PRECEDING)
