-- Ten most frequent hashtags per window [T-300s, T), every 10 s.
WITH p AS (
  SELECT post_id, received_at, lang, list_filter(string_split(text, ' '), lambda x: x <> '') AS toks
  FROM feed_posts WHERE text IS NOT NULL
), t AS (
  SELECT post_id, received_at, lang, i AS position, toks[i] AS token
  FROM (SELECT *, unnest(range(1, len(toks) + 1)) AS i FROM p)
), keyed AS (
  SELECT floor(epoch_us(received_at) / 10000000)::BIGINT AS s, token AS key FROM t  WHERE starts_with(token, '#')
), panes AS (
  SELECT s, key, count(*) AS c FROM keyed GROUP BY ALL
), counts AS (
  SELECT s + d AS k, key, sum(c)::BIGINT AS n FROM panes, range(1, 31) AS r(d) GROUP BY ALL
), ranked AS (
  SELECT k, key, n, row_number() OVER (PARTITION BY k ORDER BY n DESC, key) AS rank FROM counts
)
SELECT to_timestamp((k * 10)::DOUBLE) AS window_end, rank::INTEGER AS rank, key AS hashtag, n FROM ranked WHERE rank <= 10
