-- Top ten hashtags and top ten long words per window [T-300s, T), every 10 s.
WITH p AS (
  SELECT post_id, received_at, lang, list_filter(string_split(text, ' '), lambda x: x <> '') AS toks
  FROM feed_posts WHERE text IS NOT NULL
), t AS (
  SELECT post_id, received_at, lang, i AS position, toks[i] AS token
  FROM (SELECT *, unnest(range(1, len(toks) + 1)) AS i FROM p)
), keyed AS (
  SELECT floor(epoch_us(received_at) / 10000000)::BIGINT AS s,
         CASE WHEN starts_with(token, '#') THEN 'hashtag' ELSE 'word' END AS kind, token
  FROM t WHERE starts_with(token, '#') OR (NOT starts_with(token, '#') AND (length(token) + length(regexp_replace(token, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 4)
), panes AS (
  SELECT s, kind, token, count(*) AS c FROM keyed GROUP BY ALL
), counts AS (
  SELECT s + d AS k, kind, token, sum(c)::BIGINT AS n FROM panes, range(1, 31) AS r(d) GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY k, kind ORDER BY n DESC, token) AS rank FROM counts
)
SELECT to_timestamp((k * 10)::DOUBLE) AS window_end, kind, rank::INTEGER AS rank, token, n FROM ranked WHERE rank <= 10
