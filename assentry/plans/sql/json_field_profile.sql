WITH objects AS (SELECT * FROM ({{landed_lines}}) WHERE in_event_file),
levels AS (
  SELECT path, line_no, datehour, '' AS prefix, object FROM objects
  UNION ALL
  SELECT path, line_no, datehour, 'user.', object ->> '$.user' FROM objects
  WHERE json_type(object, '$.user') = 'OBJECT'
),
members AS (
  SELECT path, line_no, datehour, prefix || key AS field,
    json_type(object, '/' || replace(replace(key, '~', '~0'), '/', '~1')) AS kind
  FROM (SELECT *, unnest(json_keys(object)) AS key FROM levels)
),
counted AS (
  SELECT datehour, field,
    CASE WHEN kind = 'VARCHAR' THEN 'string'
      WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' ELSE lower(kind) END AS json_type,
    count(DISTINCT (path, line_no)) AS lines
  FROM members GROUP BY ALL
)
SELECT *, field = 'user' AND json_type IN ('object', 'null')
  OR field IN ('id', 'datetime', 'type', 'domain', 'user.id', 'user.country', 'user.token')
    AND json_type IN ('string', 'null') AS declared
FROM counted
