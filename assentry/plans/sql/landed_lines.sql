-- The lines of files in hour folders; object is the line if it is a JSON object.
SELECT *, regexp_extract(path, '^datehour=([^/]+)/', 1) AS datehour,
  ends_with(path, '.json') AS in_event_file,
  regexp_full_match(line, '\s*') AS is_blank,
  CASE WHEN json_type(CASE WHEN json_valid(line) THEN line END) = 'OBJECT' THEN line END AS object
FROM event_lines WHERE regexp_full_match(path, 'datehour=[^/]+/[^/]*')
