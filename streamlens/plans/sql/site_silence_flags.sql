-- Seconds since the latest second with a line, of each site and of all, up to the last line of any site.
WITH seconds AS (
  SELECT DISTINCT coalesce(site, chr(0)) AS site, floor(epoch_us(received_at) / 1000000)::BIGINT + 1 AS k FROM log_lines
), ticks AS (
  SELECT site, unnest(range(min(k), (SELECT max(k) FROM seconds) + 1)) AS t FROM seconds GROUP BY site
), own AS (
  SELECT t.site, t.t, t.t - max(s.k) OVER (PARTITION BY t.site ORDER BY t.t) AS idle FROM ticks t LEFT JOIN seconds s ON s.site = t.site AND s.k = t.t
), every AS (
  SELECT t.t, t.t - max(s.k) OVER (ORDER BY t.t) AS idle FROM (SELECT DISTINCT t FROM ticks) t LEFT JOIN (SELECT DISTINCT k FROM seconds) s ON s.k = t.t
)
SELECT nullif(o.site, chr(0)) AS site, to_timestamp(o.t::DOUBLE) AS window_end, o.idle AS idle_seconds, o.idle > 30 AS stalled, e.idle > 30 AS collector_stalled
FROM own o JOIN every e USING (t)
