-- Non-hashtag tokens longer than four UTF-16 units.
WITH p AS (
  SELECT post_id, received_at, lang, list_filter(string_split(text, ' '), lambda x: x <> '') AS toks
  FROM feed_posts WHERE text IS NOT NULL
), t AS (
  SELECT post_id, received_at, lang, i AS position, toks[i] AS token
  FROM (SELECT *, unnest(range(1, len(toks) + 1)) AS i FROM p)
)
SELECT post_id, received_at, token AS word FROM t WHERE NOT starts_with(token, '#') AND (length(token) + length(regexp_replace(token, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 4
