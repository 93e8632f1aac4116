-- Rows kept by the two-hour re-send rule, in (received_at, line_id) order per line_id.
WITH RECURSIVE r AS (
  SELECT line_id, host, site, received_at, value,
         row_number() OVER (PARTITION BY line_id ORDER BY received_at) AS rn
  FROM log_lines
), walk(line_id, rn, last_kept, kept) AS (
  SELECT line_id, rn, epoch_us(received_at), true FROM r WHERE rn = 1
  UNION ALL
  SELECT r.line_id, r.rn,
         CASE WHEN epoch_us(r.received_at) - w.last_kept <= 7200000000 THEN w.last_kept ELSE epoch_us(r.received_at) END,
         epoch_us(r.received_at) - w.last_kept > 7200000000
  FROM walk w JOIN r ON r.line_id = w.line_id AND r.rn = w.rn + 1
)
SELECT r.line_id, r.host, r.site, r.received_at, r.value FROM r JOIN walk w USING (line_id, rn) WHERE w.kept
