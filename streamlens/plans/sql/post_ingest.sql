-- Arrival time and text of every row with a text.
SELECT post_id, received_at AS ts, text FROM feed_posts WHERE text IS NOT NULL
