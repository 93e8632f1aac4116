-- The newest row of every post that has no delete notice.
SELECT post_id, received_at, created_at, kind, author_id, author, lang, reply_to_post_id, text FROM feed_posts
WHERE kind <> 'delete' AND text IS NOT NULL AND post_id NOT IN (SELECT post_id FROM feed_posts WHERE kind = 'delete')
QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at DESC, kind) = 1
