-- Hashtag occurrences per window [T-300s, T), T a multiple of 10 s.
WITH p AS (
  SELECT post_id, received_at, lang, list_filter(string_split(text, ' '), lambda x: x <> '') AS toks
  FROM feed_posts WHERE text IS NOT NULL
), t AS (
  SELECT post_id, received_at, lang, i AS position, toks[i] AS token
  FROM (SELECT *, unnest(range(1, len(toks) + 1)) AS i FROM p)
), panes AS (
  SELECT floor(epoch_us(received_at) / 10000000)::BIGINT AS s, token AS hashtag, count(*) AS c
  FROM t WHERE starts_with(token, '#') GROUP BY ALL
)
SELECT to_timestamp(((s + d) * 10)::DOUBLE) AS window_end, hashtag, sum(c)::BIGINT AS n
FROM panes, range(1, 31) AS r(d) GROUP BY ALL
