SELECT datehour,
  count(DISTINCT path) FILTER (in_event_file) AS files,
  count(DISTINCT path) FILTER (NOT in_event_file) AS skipped_files,
  count(*) FILTER (in_event_file) AS lines,
  count(*) FILTER (in_event_file AND is_blank) AS blank_lines,
  count(*) FILTER (in_event_file AND NOT is_blank AND object IS NULL) AS malformed_lines,
  count(object) FILTER (in_event_file) AS rows_written
FROM ({{landed_lines}}) GROUP BY ALL
