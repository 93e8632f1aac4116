-- Posts per non-empty one-second arrival bucket.
SELECT to_timestamp((floor(epoch_us(received_at) / 1000000)::BIGINT + 1)::DOUBLE) AS batch_end, count(*)::BIGINT AS n
FROM feed_posts WHERE text IS NOT NULL GROUP BY ALL
