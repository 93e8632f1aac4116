-- Lines that don't match the log format: without white space at their ends, or with the fields a legacy host leaves out.
WITH rests AS (
  SELECT *, trim(value, ' ' || chr(9) || chr(13) || chr(10)) AS rest FROM log_lines WHERE NOT regexp_full_match(value, {LOG_PATTERN})
), repaired AS (
  SELECT *, CASE WHEN regexp_full_match(rest, {LOG_PATTERN}) THEN 'trimmed'
                 WHEN host = 'legacy-01.cms.invalid' AND regexp_full_match(rest || ' "-" "-"', {LOG_PATTERN}) THEN 'extended' ELSE 'none' END AS repair
  FROM rests
)
SELECT line_id, host, site, received_at, repair,
       CASE repair WHEN 'trimmed' THEN rest WHEN 'extended' THEN rest || ' "-" "-"' ELSE value END AS value
FROM repaired
