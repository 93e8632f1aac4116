-- Every post with the end of its one-second arrival bucket in epoch milliseconds.
SELECT ((floor(epoch_us(received_at) / 1000000) + 1) * 1000)::BIGINT AS batch_ms, post_id, received_at, text
FROM feed_posts WHERE text IS NOT NULL
