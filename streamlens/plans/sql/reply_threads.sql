-- Posts joined by replies, absent ones included, with each thread's size, authors and time span.
WITH RECURSIVE posts AS (
  SELECT post_id, author_id, received_at, reply_to_post_id FROM feed_posts WHERE text IS NOT NULL
), links AS (
  SELECT DISTINCT post_id AS a, reply_to_post_id AS b FROM posts WHERE reply_to_post_id IS NOT NULL
), ways AS (
  SELECT a, b FROM links UNION SELECT b, a FROM links
), reached(id, other) AS (
  SELECT a, a FROM ways UNION SELECT r.id, l.b FROM reached r JOIN ways l ON l.a = r.other
), threads AS (
  SELECT id, min(other) AS thread_id FROM reached GROUP BY id
)
SELECT thread_id, count(DISTINCT post_id) AS posts, count(DISTINCT author_id) AS authors,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM threads JOIN posts ON id = post_id GROUP BY thread_id
