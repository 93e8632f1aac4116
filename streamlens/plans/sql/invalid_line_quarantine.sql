-- Lines whose whole value does not match the log format, unchanged.
SELECT line_id, host, site, received_at, value FROM log_lines WHERE NOT regexp_full_match(value, {LOG_PATTERN})
