SELECT path, line_no, datehour,
  CASE WHEN object IS NULL THEN 'malformed' ELSE 'incomplete' END AS reason,
  CASE WHEN object IS NOT NULL THEN lacking END AS missing, line
FROM (
  SELECT *, concat_ws(',',
    CASE WHEN (object ->> '$.id') IS NULL THEN 'id' END,
    CASE WHEN (object ->> '$.datetime') IS NULL THEN 'datetime' END,
    CASE WHEN (object ->> '$.type') IS NULL THEN 'type' END,
    CASE WHEN (object ->> '$.domain') IS NULL THEN 'domain' END,
    CASE WHEN json_type(object, '$.user') IS DISTINCT FROM 'OBJECT' THEN 'user' END) AS lacking
  FROM ({{landed_lines}}) WHERE in_event_file AND NOT is_blank
)
WHERE lacking <> ''
