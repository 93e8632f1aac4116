-- Seconds since the latest non-empty one-second pane, per whole second.
WITH panes AS (
  SELECT floor(epoch_us(received_at) / 1000000)::BIGINT AS s, count(*) AS pr FROM log_lines GROUP BY ALL
), ticks AS (
  SELECT unnest(range(min(s) + 1, max(s) + 2)) AS k FROM panes
), series AS (
  SELECT t.k, max(CASE WHEN p.pr > 0 THEN t.k END) OVER (ORDER BY t.k ROWS UNBOUNDED PRECEDING) AS last_busy
  FROM ticks t LEFT JOIN panes p ON p.s + 1 = t.k
)
SELECT to_timestamp(k::DOUBLE) AS window_end, (k - last_busy)::BIGINT AS idle_seconds, (k - last_busy) > 30 AS stalled
FROM series
