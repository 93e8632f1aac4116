-- The latest earlier post that each repost quotes, as a whole or cut with an ellipsis.
WITH firsts AS (
  SELECT post_id, kind, author_id, author.handle AS handle, text FROM feed_posts WHERE text IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at, kind) = 1
), reposts AS (
  SELECT post_id, author_id, CASE WHEN starts_with(text, 'RT @') AND strpos(substr(text, 5), ': ') > 0 THEN substr(text, 5) END AS rest
  FROM firsts WHERE kind = 'repost'
), quotes AS (
  SELECT post_id, author_id, left(rest, strpos(rest, ': ') - 1) AS handle, substr(rest, strpos(rest, ': ') + 2) AS quote FROM reposts
)
SELECT q.post_id, q.author_id, max(p.post_id) AS source_post_id, max_by(p.author_id, p.post_id) AS source_author_id
FROM quotes q LEFT JOIN firsts p ON p.handle = q.handle AND p.post_id < q.post_id
  AND (p.text = q.quote OR (ends_with(q.quote, '…') AND starts_with(p.text, left(q.quote, length(q.quote) - 1))))
GROUP BY ALL
