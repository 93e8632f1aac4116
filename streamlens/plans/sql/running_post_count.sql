-- Posts seen up to the end of each non-empty one-second bucket.
WITH b AS (
  SELECT floor(epoch_us(received_at) / 1000000)::BIGINT + 1 AS e, count(*) AS n
  FROM feed_posts WHERE text IS NOT NULL GROUP BY ALL
)
SELECT to_timestamp(e::DOUBLE) AS batch_end, (sum(n) OVER (ORDER BY e ROWS UNBOUNDED PRECEDING))::BIGINT AS total FROM b
