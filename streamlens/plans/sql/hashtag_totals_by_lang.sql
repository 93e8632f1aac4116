-- Hashtag occurrences per lower-cased language tag.
WITH p AS (
  SELECT post_id, received_at, lang, list_filter(string_split(text, ' '), lambda x: x <> '') AS toks
  FROM feed_posts WHERE text IS NOT NULL
), t AS (
  SELECT post_id, received_at, lang, i AS position, toks[i] AS token
  FROM (SELECT *, unnest(range(1, len(toks) + 1)) AS i FROM p)
)
SELECT lower(lang) AS lang, token AS hashtag, count(*)::BIGINT AS n FROM t WHERE starts_with(token, '#') GROUP BY ALL
